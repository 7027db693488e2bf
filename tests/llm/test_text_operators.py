"""Text operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import base64
import gzip
import os
import random
import zlib
from collections import Counter, defaultdict
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.llm import (
    jaccard_join,
    packing,
    passage_dedup,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    source_mixing,
    toxicity,
    vector_dedup,
)

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, n_chars long, size long, n_words string, row string, bucket int"


def made_up_rows(seed: int = 3) -> list[tuple]:
    """Random texts with shared passages, copies, near copies, nulls, blanks and repeated rows."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = rng.choices(words, k=40)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three four", "ONE two three four"]
    for _ in range(60):
        text = rng.choices(words, k=rng.randrange(10, 120))
        if rng.random() < 0.3:
            text[5:5] = passage
        texts.append(" ".join(text))
        if rng.random() < 0.4:
            near = text.copy()
            near[rng.randrange(len(near))] = "changed"
            texts += [" ".join(near), " ".join(text)]
    texts.append(" ".join(rng.choices(words, k=30_000)))
    rng.shuffle(texts)
    rows = [(k, t, rng.choice(["b", "a", None]), None, 1, "x", "y", 2) for k, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).persist()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def components(ids, links) -> dict:
    parent = {k: k for k in ids}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {k: top(k) for k in ids}


def test_passages_match_brute_force(docs):
    rows = [(r.doc_id, words_of(r.text)) for r in docs.collect()]
    first: dict[tuple, int] = {}
    for doc_id, words in sorted(rows):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), doc_id)
    expected = {}
    for doc_id, words in rows:
        gone = {p for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < doc_id for p in range(k, k + 13)}
        expected[doc_id] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    found = passage_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert any(removed for _, removed, _ in expected.values())


def assert_text_classes(docs):
    sets = {}
    for r in docs.collect():
        words = [w.lower() for w in words_of(r.text)]
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(docs).collect()}
    assert found == {k: (len(sets[k]), expected[k]) for k in sets}
    assert len(set(expected.values())) < len(sets)


@pytest.mark.parametrize("part_shingles", [2_000_000, 700])
def test_text_classes_match_brute_force(docs, monkeypatch, part_shingles):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part_shingles)
    assert_text_classes(docs)


def near_copies(count: int) -> list[tuple]:
    """Copies of one text of 100 words, each with 1 to 3 words changed."""
    rng = random.Random(count)
    text, rows = [f"w{k}" for k in range(100)], []
    for k in range(count):
        copy = text.copy()
        for at in rng.sample(range(100), rng.randrange(1, 4)):
            copy[at] = f"c{k}x{at}"
        rows.append((k, " ".join(copy)))
    return rows


def test_comparisons_grow_with_the_copies_of_a_text(spark):
    opened = []
    for count in (200, 800):
        docs = spark.createDataFrame(near_copies(count), "doc_id long, text string").repartition(3)
        if count == 200:
            assert_text_classes(docs)
        signed = jaccard_join.signatures(docs, 32)
        matrix = jaccard_join.shared_shingles(signed.where("packed is not null"), 8)
        sizes = signed.where("packed is null").select("doc_id", F.col("n_shingles").alias("n"))
        opened.append(jaccard_join.opened_groups(matrix, sizes).count())
    assert 200 <= opened[0] <= 400 and opened[1] <= 5 * opened[0]


def test_copies_with_rare_text_added_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for k in range(40):
        text = [f"t{k}x{n}" for n in range(rng.randrange(60, 200))]
        added = [f"a{k}x{n}" for n in range(round(len(text) * (17 + k % 9) / 100))]
        # The text itself is frequent, so that what is added sorts first.
        texts += [" ".join(text)] * 12 + [" ".join(text + added)]
    assert_text_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))


@pytest.mark.parametrize("cell_rows, size", [(4000, 16), (5, 16), (4000, 3), (4000, 8), (4000, 12)])
def test_vector_links_match_brute_force(spark, monkeypatch, cell_rows, size):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, size))
    vectors = np.concatenate([base, base + rng.normal(scale=0.25, size=base.shape), base[:5]]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2 if k < 80 else k % 40 % 2) for k, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * size, 1), (102, [float("nan")] * size, 1), (103, rows[0][1], None), (104, [], 0)]
    found = vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    degree, top = Counter(k for pair in links for k in pair), components([r[0] for r in rows + odd], links)
    assert links and {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        k: (degree[k], top[k], top[k] == k) for k in top}


def test_packing_holds_every_id_once(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, folder).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = np.frombuffer(b"".join(part for _, part, _ in sorted(pieces[r.doc_id])), "<u4").tolist()
        assert ids == reference.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert {total for _, _, total in pieces[r.doc_id]} == {len(ids)}
    filled = []
    for parts in windows.values():
        offsets, lengths = zip(*sorted(parts), strict=True)
        assert list(offsets) == [sum(lengths[:k]) for k in range(len(lengths))]
        filled.append(sum(lengths))
    padding = sum(2048 - n for n in filled if n & (n - 1))
    assert max(filled) <= 2048 and padding < 0.02 * sum(filled)


def test_tokens_do_not_depend_on_kept_parts():
    encoder = packing.Tokenizer(os.environ["TOKENIZER_DIR"])
    for text in ("a b", " a", "a ", "a  b", "a \n b", "a\n b", "it's x's 12 !? ", "é ß c", "\t x\r\n\r\n y"):
        assert encoder.encode(text) == encoder._bytes(text), text


def test_ids_of_blanks_and_markers_match_tokenizers():
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    encoder, reference = packing.Tokenizer(folder), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = [" ", " ", " ", "\xa0", "\n", "\t", "\u2003", "\u3000", "a", "b.", "é", "<|endoftext|>", "<|endoftext"]
    texts = ["a \xa0 \xa0 b", "a <|endoftext|> b", *("".join(rng.choices(pieces, k=12)) for _ in range(3000))]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_secrets_behind_encodings_point_into_the_text():
    secret = "password=hunter2hunter2"  # made up for the test
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    nested = quote(base64.b64encode(quote(secret, safe="").encode()).decode(), safe="")
    deflated = base64.b64encode(zlib.compress(secret.encode())).decode()
    for hidden in (quote(secret, safe=""), base64.b64encode(secret.encode()).decode(), packed, nested, deflated):
        text = f"some é words {hidden} and more"
        (start, kind, end, encoded), *_ = secrets.findings(text, 1 << 20)
        assert (secrets.KINDS[kind], encoded) == ("assign", True)
        assert text[start:end].rstrip("%3D=") in hidden and end - start > 20
    assert secrets.findings("plain words only, 100% of them", 1 << 20) == []
    assert secrets.findings("token=abc", 1 << 20) == []  # too short for a value


def test_secrets_beside_encoded_accents_are_found():
    config = "# Schlüssel für später, contraseña\npassword=hunter2hunter2\n".encode()  # made up for the test
    for data in (config, gzip.compress(config)):
        hidden = base64.b64encode(data).decode()
        assert secrets.findings(f"see {hidden} there", 1 << 20) == [(4, 0, 4 + len(hidden), True)]
    assert secrets.decode_run(base64.b64encode(b"\x00\x01binary data").decode(), 1 << 20) == (None, set())


@pytest.mark.parametrize("most", [1000, 5000, 1 << 20])
def test_secrets_in_large_and_divided_payloads_are_found(most):
    rng = random.Random(4)
    lines = [" ".join(f"w{rng.randrange(9999)}" for _ in range(12)) for _ in range(600)]
    secret = "password: hunter2hunter2"  # made up for the test
    inner = base64.b64encode(gzip.compress("\n".join([*lines[:99], secret]).encode())).decode()
    for line in (secret, quote(secret, safe=""), inner):
        for at in (0, 1, 299, 600):
            log = "\n".join([*lines[:at], line, *lines[at:]]).encode()
            for data in (gzip.compress(log), gzip.compress(gzip.compress(log)), zlib.compress(log),
                         gzip.compress(b"first") + gzip.compress(b"\x00\n" + log)):
                hidden = base64.b64encode(data).decode()
                found = secrets.findings(f"see {hidden} there", most)
                assert {(kind, encoded) for _, kind, _, encoded in found} == {(0, True)}
                assert all(4 <= start < end <= 4 + len(hidden) for start, _, end, _ in found)
    plain = base64.b64encode(gzip.compress("\n".join(lines).encode())).decode()
    assert secrets.findings(plain, most) == []


def test_masking_leaves_other_text_alone(spark):
    # The credentials are made up for the test.
    rows = [(1, "x token=abcdef123 y AKIA" + "A" * 16 + " z"), (2, "nothing"), (3, None), (4, "")]
    masked = secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: "x [SECRET] y [SECRET] z", 2: "nothing", 3: None, 4: ""}


def test_repeated_words_match_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        words = [b"abcdefghij"[k:k + 1] for k in (rng.randrange(rng.choice([1, 2, 3, 10])) for _ in range(rng.randrange(40)))]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        expected = {p for k, run in enumerate(runs) if often[run] > 1 for p in range(k, k + 5)}
        assert quality_rules.repeated_words(words) == len(expected)


def test_rules_separate_what_thresholds_can():
    rng = np.random.default_rng(0)
    values = rng.uniform(0, 100, (600, len(quality_rules.SHARES)))
    bad = (values[:, 0] > 80) | ((values[:, 1] > 60) & (values[:, 2] <= 30))
    rules = quality_rules.learn_rules(values, bad)
    dropped = np.any([quality_rules.covered(rule, values) for rule in rules], axis=0)
    assert (dropped == bad).mean() > 0.95 and dropped[~bad].mean() < 0.02
    assert quality_rules.learn_rules(values, np.zeros(600, bool)) == []


def test_mix_meets_its_targets(docs):
    rows = source_mixing.plan_mix(docs).collect()
    again = source_mixing.plan_mix(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        assert r.taken <= 2 * r.size and r.size == len(words_of(r.text))
        assert all(copy.shard is not None for copy in r.copies)
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in size)
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words_of(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_excess_over_a_limit_is_shared_by_weight():
    assert source_mixing.targets([100, 10, 90], [5, 2, 1], 1.5, 2) == pytest.approx([200, 20, 80])


def test_shards_are_even_and_mostly_stay_put(spark):
    names = [f"s{k}" for k in range(10)]
    before, after = (sharding.claim_slots(n, 1009) for n in (names, names[:-1]))
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.2 * len(before)
    rows = spark.range(1000).select(F.when(F.col("id") > 300, F.col("id")).alias("doc_id"), F.col("id").alias("slot2"),
                                    F.lit("old").alias("shard"))
    found = sharding.assign_shards(rows, ["doc_id"], names, 1009)
    assert found.count() == 1000 and found.where("doc_id is null").select("shard").distinct().count() == 10


def test_sharded_documents_are_whole(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, placed = spark.read.parquet(f"{folder}/documents.parquet"), sharding.sharded_documents(spark, folder)
    assert placed.columns == [*docs.columns, "slot", "shard"]
    assert placed.drop("slot", "shard").exceptAll(docs).count() == 0 and placed.count() == docs.count()


@pytest.mark.parametrize("query, label, least", [
    (quality_classifier.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.8)])
def test_held_out_labels_are_predicted(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    held = query(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = held.where(F.col(label).isNotNull()).groupBy(label).agg(F.avg((F.col(label) == F.col("predicted")).cast("int")))
    shares = dict(rows.collect())
    assert len(shares) == 2 and min(shares.values()) >= least


def test_each_pattern_of_abuse_votes_alone():
    voters = toxicity.Voters([])
    # The sentences are made up for the test.
    for k, text in enumerate((b"You're clowns.", b"Shut up!", b"Go kill yourself", b"they can go to hell",
                              b"I despise them all", b"A piece of garbage")):
        assert voters.votes(text, toxicity.distinct_words(text)) == [len(toxicity.LEXICON) + k], text
    assert voters.votes(b"They shut the door", {b"they", b"shut", b"the", b"door"}) == []


def test_models_without_labels_keep_documents(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = quality_classifier.score_quality(docs, quality_classifier.train(docs, none, F.lit(True)))
    assert {r.quality_score for r in scored.collect()} == {1.0}
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, none, F.lit(True)))
    assert all(r.toxicity_score < 0.5 for r in scored.collect())
    assert quality_rules.train_rules(docs, none) == []


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for result in (passage_dedup.remove_repeated_passages(none), jaccard_join.similar_texts(none),
                   packing.pack_documents(none, os.environ["TOKENIZER_DIR"]), secrets.find_secrets(none),
                   quality_rules.text_counts(none), source_mixing.plan_mix(none),
                   sharding.assign_shards(none, ["doc_id"], ["a", "b"], 11),
                   vector_dedup.near_duplicate_vectors(
                       spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert result.count() == 0
