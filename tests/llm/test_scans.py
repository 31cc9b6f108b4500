import base64
import gzip
import re
import zlib
from urllib.parse import quote

from corpus_pipeline import without_benchmark_passages
from ovenhouse.llm import decontamination, secrets
from ovenhouse.llm.decontamination import benchmark_overlap, remove_benchmark_passages
from ovenhouse.llm.secrets import find_secrets, redact_secrets, scan_secrets
from ovenhouse.operators.checkpoints import reliable_checkpoint
from tests.llm.texts import SCHEMA, documents, odd_texts

# Invented for these tests; it opens nothing.
SECRET = "password=hunter2hunter2"


def test_benchmark_overlap_equals_a_search_of_all_windows(spark):
    texts = odd_texts()
    texts.append("Before " + texts[9].upper().replace("É", "é") + ", after!")
    items = [texts[9], "short item", None, "!!", texts[8], texts[8]]
    texts.append("a Short... ITEM, twice: short item")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlap(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, shared = words(text), set(), set()
        for item, wording in enumerate(items):
            w = words(wording)
            n = min(10, len(w))
            windows = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if w else set()
            for j in range(len(own) - n + 1):
                if tuple(own[j : j + n]) in windows:
                    shared.add(str(item))
                    hit |= set(range(j, j + n))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(shared))


def test_contaminated_documents_or_passages_go(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    docs = documents(spark, ["clean text stays", f"before {passage} after", None])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(r.doc_id for r in remove_benchmark_passages(docs, benchmark).collect()) == [0, 2]
    cut = {r.doc_id: r.text for r in remove_benchmark_passages(docs, benchmark, whole_documents=False).collect()}
    assert cut == {0: "clean text stays", 1: "before  after", 2: None}
    none = spark.createDataFrame([], "item_id long, text string")
    assert remove_benchmark_passages(docs, none).count() == 3
    assert benchmark_overlap(docs, none).where("n_hit > 0").count() == 0


def test_large_benchmarks_go_part_by_part(spark, monkeypatch):
    passages = [" ".join(f"{c}{i}" for i in range(10)) for c in "abcdefgh"]
    nested = "start end"
    for passage in passages + passages[::-1]:
        words = passage.split()
        nested = f"{' '.join(words[:5])} {nested.removeprefix('start ').removesuffix(' end')} {' '.join(words[5:])}"
    docs = documents(spark, ["clean text stays", f"start {' '.join(passages)} end", nested, None])
    benchmark = spark.createDataFrame([*enumerate(passages), (8, "start end")], "item_id long, text string")
    whole = [sorted(benchmark_overlap(docs, benchmark).collect()), sorted(remove_benchmark_passages(docs, benchmark, False).collect())]
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 3)
    loaded = []
    monkeypatch.setattr(decontamination, "reliable_checkpoint", lambda df: loaded.append(df) or reliable_checkpoint(df))
    assert sorted(benchmark_overlap(docs, benchmark).collect()) == whole[0] and len(loaded) == 3
    cut = remove_benchmark_passages(docs, benchmark, whole_documents=False)
    assert cut.columns == docs.columns and cut.count() == 4
    assert {r.doc_id: (r.text or "").split() for r in cut.collect()} == {r.doc_id: (r.text or "").split() for r in whole[1]}
    assert benchmark_overlap(cut, benchmark).where("n_hit > 0").isEmpty()


def test_short_benchmark_items_remove_no_documents(spark, scratch):
    passage = " ".join(f"q{i}" for i in range(10))
    spark.createDataFrame([(1, "Paris"), (2, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, ["a walk through Paris", f"before {passage} after", None])
    assert sorted(r.doc_id for r in without_benchmark_passages(spark, docs, scratch).collect()) == [0, 2]


def test_secrets_under_layers_map_to_their_place():
    packed = base64.b64encode(zlib.compress(SECRET.encode())).decode()
    layers = [
        quote(SECRET, safe=""), base64.b64encode(SECRET.encode()).decode(), packed, quote(packed, safe=""),
        "".join(f"\\u{ord(c):04x}" for c in SECRET), base64.b64encode(quote(SECRET, safe="").encode()).decode(),
    ]
    for code in layers:
        plain, spans = find_secrets(f"é {code} end")
        assert [(k, 2 <= a, b <= 2 + len(code)) for a, k, b in spans if k == 0] == [(0, True, True)], code
        assert not [s for s in plain if s[1] == 0]
    assert find_secrets("%2525252541 &amp;amp;amp; no secret") == ([], [])


def test_equal_encoded_secrets_are_all_found():
    code = base64.b64encode(SECRET.encode()).decode()
    text = f"{code} and {quote(code[:-1])}%3D and {code}"
    places = [(m.start(), 0, m.end()) for m in re.finditer(re.escape(code[:-1]) + "(?:=|%3D)", text)]
    assert len(places) == 3 and find_secrets(text) == ([], places)


def test_encoded_secrets_beside_unusual_characters(spark):
    texts = [f"clé\u00a0: x {SECRET}", f"\u200b{SECRET}", f"\x01\x1b[0m {SECRET}"]
    layers = [*(t.encode() for t in texts), texts[0].encode("latin-1"), SECRET.encode("utf-16"), zlib.compress(texts[0].encode())]
    codes = [base64.b64encode(layer).decode() for layer in layers]
    assert [find_secrets(f"see {c} end")[1] for c in codes] == [[(4, 0, 4 + len(c))] for c in codes]
    clean = redact_secrets(documents(spark, [f"see {c} end" for c in codes]))
    assert {r.text for r in clean.collect()} == {"see [assign] end"}


def test_secrets_in_line_wrapped_base64():
    words = " ".join(f"w{i * i}" for i in range(60))
    text = f"{words} {SECRET} {words}"
    packed = base64.encodebytes(zlib.compress(text.encode())).decode()
    for before, code, after in [("Dear all\n", packed, "Regards\nme"), ("-----BEGIN DATA-----\n", packed.replace("\n", "\r\n"), "-----END DATA-----")]:
        assert find_secrets(before + code + after)[1] == [(len(before), 0, len(before + code.rstrip()))]
    for width in (10, 23, 64, 76):
        for shift in range(60):
            code = base64.b64encode((words[:shift] + f" {SECRET} " + words).encode()).decode()
            lines = [code[i : i + width] for i in range(0, len(code), width)]
            first, last = (shift + 1) * 4 // 3 // width, ((shift + len(SECRET)) * 4 // 3 + 1) // width
            start = len("see\n") + first * (width + 3)
            assert find_secrets("see\n" + "\n  ".join(lines))[1] == [(start, 0, start + (last - first) * (width + 3) + len(lines[last]))]
    code = base64.b64encode(f"{SECRET}!?"[:24].encode()).decode()
    assert find_secrets(f"{code}\nNext line.")[1] == [(0, 0, len(code))]


def test_unpacked_data_are_searched_to_their_end(monkeypatch):
    def places(data):
        code = base64.b64encode(data).decode()
        return find_secrets(code)[1] == [(0, 0, len(code))]

    assert places(gzip.compress(b"first ") + gzip.compress(b"second pass") + gzip.compress(SECRET[4:].encode()))
    assert places(zlib.compress(b"a, " * (23 << 20) + SECRET.encode()))
    assert places(zlib.compress("é".encode() * (33 << 20) + SECRET.encode()))
    monkeypatch.setattr(secrets, "PART", 1000)
    monkeypatch.setattr(secrets, "LARGEST_PART", 4000)
    monkeypatch.setattr(secrets, "OVERLAP", 200)
    for before in range(0, 9000, 97):
        assert places(zlib.compress(b"a, " * before + SECRET.encode() + b" b." * 3000))
        inner = base64.b64encode(b"x, " * before + SECRET.encode() + b" b." * 3000)
        assert places(zlib.compress(b"a, " * 300 + inner))


def test_plain_secrets_follow_their_patterns(spark):
    texts = [f"x {SECRET} y", "token: abc secret = abcdef", "AKIA" + "B2" * 8, "AKIA12", "f" * 24 + "g", "f" * 23, None, ""]
    rows = {r.doc_id: [tuple(s) for s in r.plain] for r in scan_secrets(documents(spark, texts)).collect()}
    assert rows == {0: [(2, "assign", 25)], 1: [(11, "assign", 26)], 2: [(0, "access", 20)], 3: [], 4: [(0, "hex", 24)], 5: [], 6: [], 7: []}
    clean = redact_secrets(documents(spark, texts))
    assert {r.doc_id: r.text for r in clean.collect()}[0] == "x [assign] y"
    assert scan_secrets(clean).where("size(spans) > 0").count() == 0
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deeply_nested_escapes_and_long_lists_of_hashes():
    """Texts made up to have as many layers, or as many secrets, as letters allow."""
    secret = "%70assword=hunter22"  # made up for the test
    for nested in ("%" + "25" * 200_000 + "70", "&" + "amp;" * 100_000 + "#112;", "\\" + "u005c" * 80_000 + "u0070", "%" + "5cu0025" * 60_000 + "70"):
        text = f"{nested}{secret[3:]}"
        assert (0, 0, len(text)) in find_secrets(text)[1]
    hashes = "\n".join(f"{i:064x}" for i in range(50_000))
    plain, spans = find_secrets(f"{hashes} %20")
    assert len(plain) == 50_000 and spans == plain
