"""SimHash groups against a brute-force version."""

import random
import re

import xxhash
from starstream.llm.components import connected_components
from starstream.llm.simhash import near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(40)] + ["It's", "ÄB", "x y", "Z z"]
    texts = [None, "", " \t\n", "One", "one", "two words", "TWO\x0bwords", "a b c", "a b c"]
    for _ in range(12):
        base = [pick.choice(vocabulary) for _ in range(pick.choice([5, 80, 400]))]
        texts += [" ".join(base)] * 2
        for _ in range(6):
            base[pick.randrange(len(base))] = pick.choice(vocabulary)
            texts.append(" ".join(base))
    texts.append("long " * 70_000 + "tail")
    rows = [(7 * i + 3, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, id int")
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    groups = plain_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert 5 < len(set(groups.values())) < len(rows) - 12


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(5, i) for i in range(6, 60)]
    odd = [(None, 3), (3, None), (70, 70), (90, 91), (91, 90), (90, 91)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    expected = {i: 100 for i in range(100, 181)} | {i: 5 for i in range(5, 60)} | {90: 90, 91: 90}
    assert got == expected
