"""Whole results against plain versions, and results that must not depend on how a table is divided."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airgrid.llm import quality_classifier, quality_rules, secrets, toxicity
from airgrid.llm.text import documents, labels


@pytest.mark.parametrize("train, score, column", [
    (quality_classifier.train, quality_classifier.score_quality, "quality_score"),
    (toxicity.train, toxicity.score_toxicity, "toxicity_score")])
def test_scores_do_not_depend_on_partitions(spark, small_dir, train, score, column):
    docs, found = documents(spark, small_dir), []
    for parts in (2, 7):
        divided = docs.repartition(parts)
        scored = score(divided, train(divided, labels(spark, small_dir), F.lit(True)))
        found.append({r["doc_id"]: r[column] for r in scored.select("doc_id", column).collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-9)


def test_open_secrets_match_the_plain_patterns(spark):
    """The texts and all secrets in them are made up for the test."""
    rng = random.Random(4)
    parts = ["password=", "Token: ", "api_key\" = '", "secret:ab", "AKIA", "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "abcdef123", "hunter2x/+",
             "passwd = é", " ", "\n", "F00D", "=x.y-z_12", "é", "apikey=AKIA" + "Z" * 17]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(400))]
    rows = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string")
    found = secrets.find_secrets(rows).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = row["text"] or ""
        spans = [("assign", m.start(), m.end()) for m in re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) >= 6]
        spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(spans) == sorted((f["kind"], f["start"], f["end"]) for f in row["findings"] if not f["encoded"])


@pytest.mark.parametrize("chain", ["%" + "25" * 500_000, "\\u005c" + "u005c" * 200_000])
def test_long_chains_of_escapes_end_soon(chain):
    """The secret is made up for the test."""
    hidden = chain + ("41" if chain[0] == "%" else "u0041") + " " + quote(quote("password=hunter22"), safe="")
    begun = time.monotonic()
    found = secrets.findings(hidden, 1 << 20)
    assert time.monotonic() - begun < 20
    assert [hidden[start:end] for start, kind, end, encoded in found if kind == 0 and encoded] == ["password%253Dhunter22"]


def test_text_counts_match_a_plain_version(spark):
    rng = random.Random(6)
    words = ["a", "b#", "c$d", "é<", "|", "long-word", "x&y%", "*", ">"]
    texts = [None, "", " \n \n", *("".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", " \n\n"])
                                           for _ in range(rng.randrange(1, 60))) for _ in range(150))]
    table = spark.createDataFrame([*enumerate(texts), (4, texts[4])], "doc_id long, text string")
    for row in quality_rules.text_counts(table).collect():
        text = texts[row["doc_id"]] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {at for k, w in enumerate(windows) if w in often for at in range(k, k + 5)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def pipeline_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, rows repeated in full, missing texts and a made-up secret."""
    rng = random.Random(8)
    text = [" ".join(rng.choices([f"w{k}" for k in range(300)], k=80)) for _ in range(12)]
    rows = [(k, t) for k, t in enumerate(text)] + [(20 + k, t) for k, t in enumerate(text[:6])]
    rows += [(30, text[0] + " more"), (31, None), (32, ""), (33, "password=hunter22 " + text[3]), (None, text[1]), (None, None)]
    table = [(k, t, "en", rng.choice(["a", "b", None]), len(t or "")) for k, t in rows]
    return table + table[:3]


def test_each_stage_keeps_what_it_should(spark, small_dir, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(pipeline_rows(), schema).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_text(spark, docs, small_dir).collect()
    ids = Counter(r["doc_id"] for r in kept)
    assert ids == Counter([*range(12), 31, 32, None, None])
    masked = {r["doc_id"]: r["text"] for r in corpus_pipeline.mask_secrets(spark, docs, small_dir).collect()}
    assert masked[33].startswith("[SECRET] ") and masked[5] == dict((r[0], r[1]) for r in pipeline_rows())[5]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name
        out = stage(spark, docs, small_dir)
        assert name == "packing" or out.schema.names == docs.schema.names
        assert out.count() > 0, name


def test_pipeline_packs_every_kept_document(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    pieces = packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("length")).collect()
    assert pieces and all(r["length"] % r["doc_tokens"] == 0 for r in pieces)
    windows = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert windows and all(r["n"] <= 2048 for r in windows)
