"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from barsmith.llm.components import connected_components
from barsmith.llm.simhash import block_masks, bucket_links, near_duplicates

SCHEMA = "doc_id long, text string, extra string"


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids_prints, bits=4):
    root = {i: i for i, _ in ids_prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in ids_prints:
        for j, b in ids_prints:
            if (a ^ b).bit_count() <= bits:
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    return {i: top(i) for i, _ in ids_prints}


def check(df, rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    groups = plain_groups(prints)
    expected = sorted((i, f"{p:016x}", groups[i]) for i, p in prints)
    assert sorted(tuple(r) for r in near_duplicates(df).collect()) == expected


def test_small_rows_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(6)]
    rows = [(i, b) for i, b in enumerate(base)]
    for i in range(60):
        text = rng.choice(base).split()
        text[rng.randrange(len(text))] = "Edited"
        rows.append((100 + i, " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "One two"), (904, "one two"), (905, "ONE two"), (906, "é É")]
    rows += [(907, "a b c d " * 5000)]
    check(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), rows)


def test_odd_table_matches_all_pairs(odd_docs):
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    check(odd_docs, rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_masks_cover_every_close_pair():
    rng = random.Random(1)
    masks = block_masks(4, 7)
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flips & m == 0 for m in masks)


def test_bucket_links_connect_like_all_pairs():
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(300)})
    links = [(a, b) for a, found in bucket_links(np.array(prints, np.uint64), 4) for b in found.tolist()]
    assert len(links) < len(prints)
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    expected = plain_groups([(p, p) for p in prints])
    assert len(links) == len(prints) - len(set(expected.values()))


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(400, 450)]
    rows = chain + hub + [(7, 7), (9, 8), (8, 9), (None, 3)]
    links = spark.createDataFrame(rows, "a long, b long")
    expected = {(i, 100) for i in range(101, 161)} | {(i, 400) for i in [500, *range(401, 450)]} | {(9, 8)}
    assert {tuple(r) for r in connected_components(links).collect()} == expected
