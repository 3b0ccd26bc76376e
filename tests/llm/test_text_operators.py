"""Text operators on small rows made up for the tests, against brute force and round trips."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from tabsmith.llm import credentials, language, likelihood, mixing, pieces, quality, simhash, token_blocks, token_files, toxicity, vector_search
from tabsmith.llm.byte_tokens import ByteTokens
from tabsmith.llm.char_map import CharMap
from tabsmith.llm.texts import fold
from tabsmith.session import scratch_path

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, fingerprint string"
#: Made-up texts: null, empty, blank, odd spacing, several scripts, and one very long one.
ODD = [None, "", "   ", "a  b \n c ", "x  y\x1c z", "日本語 ▁ テスト 😀", "<s> <unk> <|endoftext|>", "plain words here", "plain words here", "word " * 60_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, None if i == 4 else f"s{i % 3}", None, "kept out", "kept out") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-3]], SCHEMA)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def labels_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_odd_rows_and_empty_tables_have_defined_results(spark, odd_docs, empty_docs):
    labels = labels_of(spark, [(0, 1, 0), (1, None, None), (7, 1, 1), (7, 0, 0), (None, 1, 1)])
    for docs, n in ((odd_docs, len(ODD) + 1), (empty_docs, 0)):
        results = [
            credentials.find_credentials(docs),
            credentials.mask_live_credentials(docs),
            simhash.near_duplicates(docs),
            mixing.mix_sources(docs),
            mixing.in_mixed_order(docs),
            token_files.tokens_through_files(docs, scratch_path(spark, "tokens"), BPE, 2),
            pieces.encode_pieces(docs, PIECES),
            quality.score_quality(docs, labels, fold("doc_id")),
            language.predict_language(docs, language.fit_dictionaries(docs)),
            toxicity.grade_toxicity(docs, toxicity.fit_severity(docs, labels)),
            likelihood.quality_rules(docs, likelihood.fit_ratios(docs, labels)),
        ]
        assert [r.count() for r in results] == [n] * len(results)
    assert toxicity.without_toxic(empty_docs, toxicity.SeverityModel({}, (40.0, 41.0, 42.0))).columns == odd_docs.columns


def test_credentials_keep_base_spans_and_tell_examples_from_live_ones(spark):
    # Invented credentials: one is copied by three owners, the other has a single owner.
    shared, own = "AKIA" + "EXAMPLE7" * 2, "0123456789abcdef0123456789abcdef"
    docs = spark.createDataFrame([(1, f"é {shared} ", "a"), (2, shared, "b"), (3, shared, "c"), (4, f"Token = '{own}' end", "a"), (5, "token=ab: secret", "a")], "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["verdict"]) for s in r["credentials"]] for r in credentials.find_credentials(docs).collect()}
    assert found[1] == [("access", 2, 22, "example")]
    assert found[4] == [("assign", 0, 41, "live"), ("hex", 9, 41, "live")]
    assert found[5] == []
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_live_credentials(docs).collect()}
    assert masked[4] == "[credential]' end" and masked[2] == shared


def test_a_key_in_many_files_of_one_owner_is_live(spark):
    # An invented key that one owner has in twelve files, and another has in one.
    key = "AKIA" + "Q7R2M5X9" * 2
    docs = spark.createDataFrame([(i, f"{i} {key}", "b" if i == 11 else "a") for i in range(13)], "doc_id long, text string, source string")
    spans = [s for r in credentials.find_credentials(docs).collect() for s in r["credentials"]]
    assert [(s["owners"], s["repositories"], s["verdict"]) for s in spans] == [(2, 13, "live")] * 13
    assert credentials.mask_live_credentials(docs).filter(F.col("text").contains(key)).isEmpty()


def test_credentials_without_digits_are_live(spark):
    # Invented credentials of letters and punctuation, and a placeholder.
    texts = ["password = Kv-hTz.wQpLm", "AKIA" + "QWERTZUIOPASDFGH", "password = xxxxxxxxxxxx"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["kind"], s["verdict"]) for s in r["credentials"]] for r in credentials.find_credentials(docs).collect()}
    assert found == {0: [("assign", "live")], 1: [("access", "live")], 2: [("assign", "weak")]}


def test_words_after_a_password_label_stay(spark):
    # Made-up sentences with labels in them, and invented credentials.
    texts = ["The secret: gardening needs patience. Token: economy", "password: hunting, token: Believe.me", "password = xqzvkjwpqhg", "secret=hTzwQpLmKvRx"]
    prose = "the economy needs patience and gardening is believed to be a means of meeting the hunting season as one has been taught to " * 40
    docs = spark.createDataFrame([*[(i, t, "a") for i, t in enumerate(texts)], (9, prose, "b")], "doc_id long, text string, source string")
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_live_credentials(docs).collect()}
    assert masked == {0: texts[0], 1: texts[1], 2: "[credential]", 3: "[credential]", 9: prose}


def test_owners_count_in_documents_that_have_gone(spark):
    # An invented key in a manual that four owners copied.
    text = "AKIA" + "Q7R2M5X9" * 2
    corpus = spark.createDataFrame([(i, text, f"owner{i}") for i in range(4)], "doc_id long, text string, source string")
    one = corpus.filter("doc_id = 0")
    assert credentials.mask_live_credentials(one).first()["text"] == "[credential]"
    assert credentials.mask_live_credentials(one, corpus=corpus).first()["text"] == text


def test_columns_of_any_name_keep_their_values(spark):
    names = ["id", "_id", "sampled", "_toxic", "_trusted", "_position", "_live_spans", "_text_key", "_first", "_row", "_place", "row", "key", "live", "owner", "label", "toxic", "position", "place"]
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 999, 60)) for _ in range(30)]
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}", *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    labels = labels_of(spark, [(i, i % 2, int(i % 3 == 0)) for i in range(30)])
    clean = toxicity.SeverityModel({}, (40.0, 41.0, 42.0))
    for kept in (toxicity.without_toxic(docs, clean), simhash.keep_one_per_group(docs), credentials.mask_live_credentials(docs), mixing.in_mixed_order(docs)):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(rows)
    assert set(language.fit_dictionaries(docs)) == {"de", "en"}
    assert toxicity.fit_severity(docs, labels).cuts and likelihood.fit_ratios(docs, labels).any()


def test_pieces_equal_the_library_and_span_the_text(spark, odd_docs):
    library = SentencePieceProcessor(model_file=PIECES)
    for r in pieces.encode_pieces(odd_docs.select("text", F.col("text").alias("doc_id")), PIECES).collect():
        text = r["doc_id"] or ""
        assert r["pieces"] == library.encode(text) and r["decoded"] == library.decode(r["pieces"])
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(r["starts"], r["ends"], strict=True)) == raw


def test_character_map_normalises_like_the_library():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = CharMap(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    for text in ("ﬁ ½ Ａｂ", "①　x  y ", "é ｶﾞ ㍿", "  a  ", "a\tb\x01c", ""):
        normal, origin = own.normalise(text)
        assert normal == library.normalize(text) and len(origin) == len(normal.encode()) + 1
        assert (np.diff(origin) >= 0).all()


def test_token_files_give_back_every_document(spark, odd_docs):
    library = Tokenizer.from_file(BPE)
    path = scratch_path(spark, "tokens") + "/t"
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write_tokens(docs, path, BPE, 2)
    start = 0
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in sorted(token_files.read_tokens(spark, path).collect()):
        ids = [*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"], r["tokens"]) == (start, len(ids), ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_added_tokens_inside_a_text_are_single_ids():
    library, own = Tokenizer.from_file(BPE), ByteTokens(BPE)
    for text in ("a<|endoftext|>b", "one two <|endoftext|> three", "<|endoftext|>", "one <|endoftext| > two"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert (library.token_to_id("<|endoftext|>") in ids) == ("<|endoftext|>" in text)


@pytest.mark.parametrize("ids", [[], [7], [5] * 300, [0, 2**32 - 1] * 200, list(range(1000))])
def test_blocks_round_trip_whole_and_in_part(ids):
    segment = token_blocks.pack(np.array(ids, dtype=np.uint32))
    assert token_blocks.unpack(segment).tolist() == ids
    assert token_blocks.unpack(segment, 3, 290).tolist() == ids[3:290]


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(words, 400)) for _ in range(60)]
    texts += [t.rsplit(" ", k)[0].upper() for t in texts[:30] for k in (1, 2, 3)] + ["", "  ", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def brute(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints, root = [brute(t) for t in texts], list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = sorted(simhash.near_duplicates(docs).collect())
    assert [(r["fingerprint"] % 2**64, r["component"]) for r in got] == list(zip(prints, root, strict=True))
    assert sorted(r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()) == sorted(set(root))


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    rng = np.random.default_rng(4)
    a, b, c, d = (" ".join(f"w{i}" for i in rng.integers(0, 9999, 200)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (4, d), (4, d), (None, a), (None, "alone"), (None, "alone"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (3, d), (None, "alone"), (5, None)], key=str)


def test_covering_masks_leave_a_shared_bucket_for_every_close_pair():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for i in range(64):
        for j in range(i, 64):
            assert any(not (m >> i) & 1 and not (m >> j) & 1 for m in masks)


def test_mixture_stays_within_a_block_of_every_weight():
    weights = {"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.5}
    blocks = {"a": 4000, "b": 300, "c": 900, "d": 70}
    phases = mixing.schedule(blocks, weights)
    turns = {n: mixing.block_turns(phases, n, np.arange(b)) for n, b in blocks.items()}
    assert sorted(np.concatenate(list(turns.values())).tolist()) == list(range(sum(blocks.values())))
    first_out = min(t.max() for t in turns.values())
    for n, t in turns.items():
        seen = np.searchsorted(t, np.arange(1, first_out), side="left")
        assert np.abs(seen - weights[n] / 10 * np.arange(1, first_out)).max() < 1


def test_long_mixtures_stay_within_a_block_of_weights_that_fill_no_round_cycle():
    blocks = {"large": 80_000, **{f"s{i:02}": 8_400 for i in range(19)}}
    weights = mixing.flattened_weights(blocks, 0.5)
    schedule = mixing.schedule(blocks, weights)
    turns = {n: mixing.block_turns(schedule, n, np.arange(b)) for n, b in blocks.items()}
    assert sorted(np.concatenate(list(turns.values())).tolist()) == list(range(sum(blocks.values())))
    passed = np.arange(1, min(t.max() for t in turns.values()))
    for n, t in turns.items():
        seen = np.searchsorted(t, passed, side="left")
        assert np.abs(seen - weights[n] / sum(weights.values()) * passed).max() < 1


def test_nearest_vectors_reach_the_recall_and_measure_exactly(spark):
    rng = np.random.default_rng(5)
    made = rng.standard_normal((3000, 16))
    made[:800] = made[0]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9100, [1.0, 2.0])]
    table = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(made)], *odd], "vec_id long, embedding array<double>")
    rows = vector_search.nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(np.linalg.norm(made[r["query_id"]] - made[r["vec_id"]]))
    hits = 0
    for q in range(0, 3000, 100):
        far = np.linalg.norm(made - made[q], axis=1)
        far[q] = np.inf
        hits += len(set(np.lexsort((np.arange(3000), far))[:10]) & set(got[q]))
    assert set(got) == set(range(0, 3000, 100)) and hits / 300 >= 0.9
    assert got[100] == list(range(10))


def test_queries_with_few_vectors_in_reach_find_them_all(spark):
    rng = np.random.default_rng(8)
    # Six vectors of one length, and a far group of another length in which each stands alone.
    few, wide = rng.standard_normal((6, 64)), rng.standard_normal((5000, 48)) * np.geomspace(1, 1e4, 5000)[:, None]
    made = {i: v for i, v in enumerate([*few, *wide])}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in made.items()], "vec_id long, embedding array<double>")
    asked = [*range(6), *range(1005, 5006, 1000), 5005]
    got = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id").isin(asked)).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in asked[:6]:
        assert got[q] == sorted(set(range(6)) - {q}, key=lambda i: np.linalg.norm(few[i] - few[q]))
    assert {len(got[q]) for q in asked[6:]} == {10}
    far = np.linalg.norm(wide - wide[-1], axis=1)
    assert got[5005] == (np.argsort(far)[1:11] + 6).tolist()


def test_one_long_vector_and_a_dense_group_leave_small_buckets(spark, monkeypatch):
    rng = np.random.default_rng(9)
    made = rng.standard_normal((4000, 16))
    made[:1500] = made[0] + 0.01 * rng.standard_normal((1500, 16))
    made[-1] *= 1e4
    met = []
    meet = vector_search._meet
    monkeypatch.setattr(vector_search, "PART_ROWS", 200)
    monkeypatch.setattr(vector_search, "_meet", lambda index, visits, k: met.append(index) or meet(index, visits, k))
    table = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(made)], (0, [9.0] * 16)], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert met[0].groupBy(*vector_search.KEYS).count().agg(F.max("count")).first()[0] < 300
    made[0] = min(made[0].tolist(), [9.0] * 16)
    far = {q: np.linalg.norm(made - made[q], axis=1) for q in range(0, 4000, 100)}
    assert np.mean([len(got[q] & set(np.argsort(d)[1:11].tolist())) / 10 for q, d in far.items()]) >= 0.9


def test_rule_counts_equal_a_plain_count(spark):
    texts = ["a b c a b c d", "x\nx\n \n \ny#*", "", "one " * 80, " ".join(f"w{i}" for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in likelihood.quality_rules(docs, np.zeros(likelihood.BUCKETS)).collect():
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"], r["base_failed"], r["kept"]) == (len(lines) - len(set(lines)), len(repeated), failed, not failed)


def test_learned_models_hold_on_rows_they_have_not_seen(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels, fold("doc_id")).filter("fold = 0").join(labels, "doc_id")
    assert scored.select(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("double"))).first()[0] >= 0.9
    dictionaries = language.fit_dictionaries(docs.filter(fold("doc_id") != 0))
    held = language.predict_language(docs, dictionaries).filter(fold("doc_id") == 0).join(docs, "doc_id")
    assert held.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] >= 0.95
    model = toxicity.fit_severity(docs, labels.filter(fold("doc_id") != 0))
    graded = toxicity.grade_toxicity(docs, model).filter(fold("doc_id") == 0).withColumnRenamed("toxic", "found").join(labels, "doc_id")
    assert graded.select(F.avg((F.col("found").cast("int") == F.col("toxic")).cast("double"))).first()[0] >= 0.95


def test_digest_of_no_spans_is_that_of_the_empty_text(spark, sf001):
    from tabsmith.llm.jobs import credential_report

    rows = credential_report(spark, sf001).filter("spans = ''").collect()
    assert rows and {r["base_sha256"] for r in rows} == {hashlib.sha256(b"").hexdigest()}
