import random

from ovenhouse.llm.repetition import find_runs, periodic_runs
from tests.llm.texts import SCHEMA, documents, odd_texts


def all_runs(words, least, exponent):
    """Every period tried at every place."""
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            if end > start and len(run) >= max(least, exponent * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found)


def patterned(r, length):
    words = []
    while len(words) < length:
        words += [f"w{r.randrange(3)}" for _ in range(r.randrange(1, 9))] * r.randrange(1, 7)
    return words


def test_runs_equal_a_trial_of_all_periods():
    r = random.Random(4)
    for _ in range(400):
        words, least, exponent = patterned(r, r.randrange(60)), r.choice((1, 8, 24)), r.choice((2, 3))
        assert periodic_runs(words, least, exponent) == all_runs(words, least, exponent)


def test_documents_with_runs_between_plain_text(spark):
    r = random.Random(9)
    plain = [" ".join(f"{chr(97 + i)}{r.randrange(900)}é" for _ in range(40)) for i in range(6)]
    mixed = [f"{plain[i]}\t {' '.join(patterned(r, 90))}\n{plain[-i]} {' '.join(patterned(r, 50))} " for i in range(5)]
    copied = f"{plain[0]} {plain[1]} {plain[0]}"  # repeated, but not back to back
    texts = [*(t for t in odd_texts() if len(t or "") < 9000), *mixed, copied, "Aa aA " * 12, "x " * 24, "x " * 23]
    for doc, runs, collapsed in find_runs(documents(spark, texts)).collect():
        words = [w.decode() for w in (texts[doc] or "").encode().split()]
        expected = all_runs(words, 24, 3)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert list(map(tuple, runs)) == expected
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_null_and_repeated_ids_keep_their_rows(spark):
    rows = [(None, "a b " * 12, "x", 1), (1, "a " * 30, "x", 1), (1, None, "x", 1)]
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted([(None, [(0, 24, 2)], "a b"), (1, [(0, 30, 1)], "a"), (1, [], "")], key=str)
    assert find_runs(documents(spark, [])).count() == 0
