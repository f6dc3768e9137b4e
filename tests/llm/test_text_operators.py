"""The operators on texts against plain Python over small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paperlake.llm import exact_dedup, quality_model, shingle_join, source_mix, token_files, url_rules
from paperlake.llm.byte_text import buffer_of
from paperlake.llm.elias_fano import EliasFano
from paperlake.llm.exact_dedup import CuckooFilter, DigestIndex

SCHEMA = "doc_id long, text string, source string, component long, size string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies of one text, copies in other case, one passage in many texts, odd ones and repeated rows."""
    random.seed(11)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    text = lambda n: random.choices(vocabulary, k=n)
    base, passage, texts = text(120), text(60), []
    for _ in range(60):
        near = list(base)
        for _ in range(random.randint(0, 9)):
            near[random.randrange(120)] = random.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [" ".join(text(random.randint(5, 80)) + passage + text(random.randint(0, 80))) for _ in range(40)]
    texts += [" ".join(base).lower(), " ".join(base).upper(), "", None, " \n", "one two", "ONE  two", "a b c d e", "x" * 30_000, " ".join(text(20_000)), "tab\tand wide blank 's it's 123 !!"]
    made = [(i * 3, t, f"s{i % 4}" if i % 11 else None, i, "clash") for i, t in enumerate(texts)]
    return made + [made[5], made[100], (None, texts[0], "s1", 1, "clash"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.mark.parametrize("sizes", [{}, {"block_shingles": 60, "bucket_bytes": 2000}], ids=["usual", "many blocks"])
def test_similar_documents(rows, docs, sizes):
    sets = {}
    for doc_id, text, *_ in rows:
        own = words(lower(text))
        sets[doc_id] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    ids = sorted(i for i in sets if i is not None)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    found = shingle_join.document_components(docs, **sizes).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), find(row.doc_id))
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {None, *(i for i in ids if find(i) == i)}


def test_exact_duplicates(rows, docs):
    digest = lambda text: hashlib.sha256(lower(text).encode()).hexdigest()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(digest(text), []).append(doc_id)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert sorted(row.text_sha256 for row in found) == sorted(digest(text) for _, text, *_ in rows)
    for row in found:
        own = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (max((i for i in own if i is not None), default=None), len(own))
        assert not row.kept or row.doc_id == row.keep_id
    assert sum(row.kept for row in found) == len(groups)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and sorted(digest(row.text) for row in left.collect()) == sorted(groups)


def test_stored_index_takes_new_and_deleted_texts(spark):
    digest = lambda name: bytearray(hashlib.sha256(name).digest())
    records = [(digest(b"a"), 1, 0, 2), (digest(b"a"), 9, 1, 1), (digest(b"b"), 3, 0, 4), (digest(b"b"), None, 0, 0)]
    merged = exact_dedup.merge_groups(spark.createDataFrame(records, "digest binary, keep_id long, keep_row long, group_size long")).collect()
    assert [(bytes(r.digest), r.keep_id, r.group_size) for r in merged] == [(bytes(digest(b"a")), 9, 3)]


def test_cuckoo_index_grows_and_deletes():
    names = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    index = DigestIndex(capacity=8)
    for name in names:
        index.insert(name, [1, 1, 1])
    assert all(index.get(name) for name in names) and index.capacity > 8
    assert all(index.delete(name) for name in names[::2]) and not index.delete(names[0])
    assert [index.get(name) is not None for name in names] == [False, True] * 1500
    small = CuckooFilter(1)
    assert not all([small.add(name) for name in names[:50]])


def test_elias_fano():
    random.seed(3)
    for values in ([], [7], [5, 5, 5], [-9, 0, 0, 2**40], sorted(random.choices(range(10**6), k=1000)), list(range(300))):
        coded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
        assert coded.values().tolist() == values == [coded.select(i) for i in range(len(values))]
    assert len(EliasFano.of(np.arange(0, 10**7, 1000)).to_bytes()) < 10**4 * 2
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])


def test_token_files(spark, rows, docs, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, definition, str(tmp_path / "files"))
    found = sorted(token_files.read_documents(spark, str(tmp_path / "files")).collect(), key=lambda row: row.start)
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert sorted((row.doc_id or -1, list(row.ids)) for row in found) == sorted((doc_id or -1, encode(text)) for doc_id, text, *_ in rows)
    assert [row.start for row in found] == np.cumsum([0] + [len(row.ids) for row in found])[:-1].tolist()
    names = [row.doc_id for row in found if row.doc_id is not None]
    assert names == sorted(names) and found[0].doc_id is None
    sums = {row.start: row for row in token_files.document_checksums(spark, str(tmp_path / "files")).collect()}
    assert all(sums[row.start].ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) for row in found)
    assert token_files.read_document(spark, str(tmp_path / "files"), 6).tolist() == encode(rows[2][1])
    assert token_files.read_document(spark, str(tmp_path / "files"), 7) is None
    token_files.write_token_files(docs.limit(0), definition, str(tmp_path / "none"))
    assert token_files.document_checksums(spark, str(tmp_path / "none")).count() == 0


def test_texts_that_end_in_white_space_keep_their_ids():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    # Made-up texts: some end in white space, others begin with an empty line.
    texts = ["Title\n", "\n\nFirst", "Title \n\n", "\n\n\nSecond line", "wide\u3000", " \u00a0", "  next", "end \x1c", "\n last"]
    encoder = token_files.PartEncoder(token_files.VocabularyEncoder(definition))
    found = [own.tolist() for _, ids, first in encoder.encoded(*buffer_of(pa.array(texts))) for own in np.split(ids, first[1:-1])]
    assert found == [x.ids for x in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]


def test_strings_of_special_tokens_are_ordinary_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.VocabularyEncoder(file.read())
    # Made-up parts that name the end token.
    for ids, part in zip(encoder(["a<|endoftext|>b", " <|endoftext|>"]), ["a<|endoftext|>b", " <|endoftext|>"]):
        assert 50256 not in ids and encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False) == part


def test_source_mix(spark):
    random.seed(8)
    rows = [(i, random.choice([0, 3, 40, 200, 900]), random.choice([["a"], ["a"], ["a"], ["b"], ["b", "a"], [None], ["c"]])) for i in range(3000)] + [(1, 40, ["a"])] * 3
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    mix = source_mix.Mix(docs)
    taken = mix.copies(docs).collect()
    assert len(taken) == len(rows) and max(row["copies"] for row in taken) <= 3
    assert sorted(mix.copies(docs.repartition(7)).collect()) == sorted(taken)
    for name in ("c", None):
        assert sum(row["size"] * row["copies"] for row in taken if list(row.sources) == [name]) == pytest.approx(mix.targets[name], rel=0.01)
    assert source_mix.Mix(docs.limit(0)).copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_source_mix_fills_the_gap_before_a_very_long_document(spark, seed):
    random.seed(5)
    rows = [(i, random.randint(50, 700), ["a"]) for i in range(500)] + [(500, 100_000, ["a"])] + [(i, 1000, ["b"]) for i in range(501, 1001)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    mix = source_mix.Mix(docs, seed=seed, shares=(1, 3))
    taken = mix.copies(docs).where("sources[0] = 'a'").collect()
    gap = mix.targets["a"] - sum(row["size"] * row["copies"] for row in taken)
    assert abs(gap) <= min(row["size"] for row in taken if row["copies"] == 0)


def test_mix_targets_stop_at_three_times_the_size():
    found = source_mix.targets({"b": 10, "a": 100, None: 1000})
    assert found["b"] == 30 and found["a"] == 300 and found[None] == pytest.approx(780)
    assert source_mix.routed_words({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 20}) == {("a",): 10, ("a", "b"): 20}


def test_quality_model(spark):
    """Made-up texts: plain ones, and ones with a shouted passage somewhere."""
    random.seed(2)
    plain = lambda n: " ".join("".join(random.choices("etaoinshrdlu", k=random.randint(2, 8))) for _ in range(n))
    texts = [(i, plain(200) + (" " + plain(90).upper() + "!! ") * (i % 3 == 0) + plain(150), int(i % 3 > 0)) for i in range(500)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text, _ in texts] + [(None, None, None)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, label) for i, _, label in texts if i < 300] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = quality_model.fit_documents(docs, labels)
    scores = {row.doc_id: row.score for row in docs.select("doc_id", quality_model.quality_score(F.col("text"), model).alias("score")).collect()}
    assert sum((scores[i] >= 0.7) == label for i, _, label in texts if i >= 300) >= 196
    assert all(0 <= score <= 1 for score in scores.values())
    nothing = quality_model.fit_documents(docs, labels.limit(0))
    assert docs.select(quality_model.quality_score(F.col("text"), nothing).alias("score")).distinct().first().score == 0.5


def test_url_rules(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"), "http://www.example.net/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://x.org/fr/porn": ("x.org", "/fr/porn", "org/fr/", "allow"), "http://x.org/porn": ("x.org", "/porn", None, "block"),
        "http://x.org/popcorn-sextant": ("x.org", "/popcorn-sextant", None, "allow"), "http://x.org/casino": ("x.org", "/casino", None, "allow"),
        "http://x.org/casino/casino": ("x.org", "/casino/casino", None, "allow"), "http://x.org/casino-poker": ("x.org", "/casino-poker", None, "block"),
        "http://a.net": ("a.net", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(cases)], "page_id long, url string, host string")
    assert [tuple(row)[1:5] for row in url_rules.judge_urls(pages).orderBy("page_id").collect()] == list(cases.values())
