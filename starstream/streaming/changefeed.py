"""Decoding customer change-feed messages and risk-score messages.

A change message is a JSON envelope of a sorted-set write whose first entry's
``element`` is base64 of a customer JSON record.  Every step maps malformed
input to null (never an error), so one bad message cannot stop a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.functions.values import (array_item_field, decode_base64, is_json_object,
                                         is_standard_base64, parse_json, year_text)
from starstream.schemas import CHANGE_ENVELOPE, CUSTOMER, RISK_SCORE

CUSTOMER_FIELDS = [f.name for f in CUSTOMER.fields]


def parse_scores(messages: DataFrame) -> DataFrame:
    """Score messages as ``customer, score, riskDate`` next to the topic columns."""
    s = parse_json("value", RISK_SCORE)
    return messages.select("*", s["customer"].alias("customer"), s["score"].alias("score"),
                           s["riskDate"].alias("riskDate"))


def decode_change_feed(messages: DataFrame) -> DataFrame:
    """Envelope -> first entry -> base64 -> customer JSON, next to the topic columns."""
    env = parse_json("value", CHANGE_ENVELOPE)
    element = array_item_field(env["zSetEntries"], 0, "element")
    text = F.when(is_json_object(decode_base64(element)), decode_base64(element))
    c = parse_json(text, CUSTOMER)
    return messages.select("*", *[c[f].alias(f) for f in CUSTOMER_FIELDS])


def birth_years(customers: DataFrame) -> DataFrame:
    """Customer records with both an email and a birthday, and the birth year as text."""
    return (customers.filter(F.col("email").isNotNull() & F.col("birthDay").isNotNull())
            .withColumn("birthYear", year_text("birthDay")))


def reject_reasons(messages: DataFrame) -> DataFrame:
    """The first failing test of each change message, or null when it is usable."""
    env = parse_json("value", CHANGE_ENVELOPE)
    entries = env["zSetEntries"]
    element = array_item_field(entries, 0, "element")
    text = decode_base64(element)
    keys = F.when(is_json_object(text), F.json_object_keys(text))
    c = parse_json(text, CUSTOMER)
    reason = (F.when(~is_json_object("value") | entries.isNull(), F.lit("bad_envelope"))
              .when(F.size(entries) == 0, F.lit("no_entries"))
              .when(element.isNull() | ~is_standard_base64(element) | text.isNull(), F.lit("bad_base64"))
              .when(keys.isNull(), F.lit("bad_json"))
              .when(~F.arrays_overlap(keys, F.array(*[F.lit(f) for f in CUSTOMER_FIELDS])),
                    F.lit("not_customer"))
              .when(c["email"].isNull() | c["birthDay"].isNull(), F.lit("incomplete")))
    return messages.select("*", reason.alias("reason"))
