import re

import numpy as np
import pytest
import xxhash

from ovenhouse.llm import simhash
from ovenhouse.llm.simhash import link_fingerprints, simhash_classes
from tests.llm.texts import SCHEMA, documents, odd_texts


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(numbers):
    found = {n: n for n in numbers}
    for a in numbers:
        for b in numbers:
            if (a ^ b).bit_count() <= 3 and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = {n: low if f == high else f for n, f in found.items()}
    return found


def signed(number):
    return number - (1 << 64) if number >> 63 else number


def test_fingerprints_and_classes_equal_a_comparison_of_all_pairs(spark):
    texts = odd_texts()
    texts += [texts[10].upper(), texts[-4] + " x"]
    prints = [fingerprint(t) for t in texts]
    by_print = components(set(prints))
    classes = {f: min(i for i, p in enumerate(prints) if by_print[p] == by_print[f]) for f in prints}
    found = sorted(map(tuple, simhash_classes(documents(spark, texts)).collect()))
    assert found == [(i, signed(p), classes[p]) for i, p in enumerate(prints)]


@pytest.mark.parametrize("crowd", [2, 256])
def test_links_reach_up_to_three_bits_whatever_the_size_of_groups(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    r = np.random.default_rng(3)
    numbers = {0, 1 << 63}
    for centre in (int(r.integers(1 << 62)), 0xFFFFFFFF, 0):
        for _ in range(60):
            numbers.add(centre ^ sum(1 << int(b) for b in r.choice(64, r.integers(0, 6), replace=False)))
    found = link_fingerprints(spark.createDataFrame([(signed(n),) for n in numbers], "fingerprint long")).collect()
    expected = components(numbers)
    by_component = {}
    for n in numbers:
        by_component.setdefault(expected[n], set()).add(signed(n))
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in by_component.values() if len(g) > 1)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    rows = [(5, "one two three", "x", 1), (5, "other words here", "x", 1), (None, "one two three", "x", 1), (3, "ONE two\tthree", "x", 1), (None, "alone in this", "x", 1)]
    found = [(r.doc_id, r.component_id) for r in simhash_classes(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted([(5, 3), (5, 5), (None, 3), (3, 3), (None, None)], key=str)
    assert simhash_classes(documents(spark, [])).count() == 0


def test_listed_signatures_are_not_broadcast(spark):
    numbers = np.random.default_rng(5).integers(-(2**63), 2**63, 4000).tolist()
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        found = link_fingerprints(spark.createDataFrame([(n,) for n in [*numbers, numbers[0] ^ 7]], "fingerprint long").coalesce(1))
        assert {r.node for r in found.collect()} == {numbers[0], numbers[0] ^ 7}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
