import re
from itertools import combinations

import numpy as np

from ovenhouse.llm.components import connected_components
from ovenhouse.llm.near_duplicates import drop_near_duplicates, near_duplicates, sketches
from ovenhouse.llm.textscan import mix
from tests.llm.texts import SCHEMA, documents, odd_texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(texts):
    sets, found = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((found[a], found[b]))
            found = [low if f == high else f for f in found]
    return [(i, len(s), f, i == f) for i, (s, f) in enumerate(zip(sets, found, strict=True))]


def test_classes_equal_a_comparison_of_all_pairs(spark):
    texts = odd_texts()
    assert sorted(map(tuple, near_duplicates(documents(spark, texts)).collect())) == classes(texts)


def test_chain_of_edits_is_one_class(spark):
    words = [f"word{i}" for i in range(120)]
    texts = [" ".join(words[i * 8 : i * 8 + 60]) for i in range(6)]  # neighbours share 48 of 64 shingles, others fewer
    assert sorted(map(tuple, near_duplicates(documents(spark, texts)).collect())) == classes(texts)
    assert {c for _, _, c, _ in classes(texts)} == {0}


def test_one_row_of_each_class_stays_with_its_columns(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    doubled = docs.union(docs).union(spark.createDataFrame([(None, texts[8], "x", 1)], SCHEMA))
    kept = drop_near_duplicates(doubled)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [i for i, _, _, own in classes(texts) if own]
    assert ids.count(None) == 1


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_sketches_estimate_similarity():
    numbers = mix(np.arange(3000, dtype=np.uint64))
    for n in (1, 7, 400):
        a, b = np.sort(numbers[: 4 * n]), np.sort(numbers[n : 4 * n])
        first, second = sketches([a, b])
        assert (first != np.uint64(2**64 - 1)).all()
        assert abs((first == second).mean() - 0.75) < 0.08


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
