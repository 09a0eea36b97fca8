"""The corpus operators applied to the tables of a folder, one function per report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.llm import (
    decontaminate,
    divergence,
    fill_in_middle,
    licenses,
    line_quality,
    lm_scoring,
    mixing,
    near_duplicates,
    secret_scan,
    sharding,
    toxicity,
    vector_search,
)
from carefeed.llm.frames import table

SHARDS = 8


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_documents(documents)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix: sources weigh 1, 2, 3, repeating; fragments under 50 words count half."""
    size = mixing.word_count(F.col("text"))
    preference = F.when(size < 50, 0.5).otherwise(1.0)
    return mixing.mix_sources(documents, mixing.repeating_weights(documents), size, preference)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, by kind."""
    found = secret_scan.scan_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count("random"),
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document in a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(documents, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(documents).select("doc_id", "class_id", "kept")


def likelihood_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model of the whole corpus predicts each document."""
    return lm_scoring.score_documents(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "log_likelihood", (F.col("log_likelihood") / F.greatest("n_words", F.lit(1))).alias("per_word")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    index = vector_search.index_vectors(table(spark, tables_dir, "embeddings"))
    found = vector_search.nearest(index, index.filter(F.col("id") % 100 == 0), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(documents, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How severe the toxic language of each document is."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_from_labels(documents, table(spark, tables_dir, "labels"))
    return toxicity.grade_documents(documents, model).select("doc_id", "severity", "grade", "toxic")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices that documents contain."""
    found = licenses.find_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, by a model that has not seen the labels of a third of them."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = line_quality.fit_from_labels(documents, table(spark, tables_dir, "labels").filter(~held_out))
    scored = line_quality.score_documents(documents, model)
    predicted = (F.col("quality_score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), predicted.alias("predicted"))


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, and digests of the result and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("formatted", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("formatted"), F.col("form")), 256).alias("restored_sha256"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabularies of sources lie apart, and the terms that set each source apart."""
    return divergence.audit_sources(table(spark, tables_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents
),
words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs
),
kept AS (SELECT lang, term, count(*) AS c FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
counts AS (SELECT lang, source, term, count(*) AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, count(*) AS v, sum(c) AS n FROM kept GROUP BY ALL),
groups AS (
  SELECT g.lang, g.source, coalesce(s.v, 0) AS v, coalesce((SELECT sum(c) FROM counts c WHERE c.lang = g.lang AND c.source = g.source), 0) AS n
  FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN sizes s USING (lang)
),
chances AS (
  SELECT g.lang, g.source, k.term, coalesce(c.c, 0) AS c, CAST(1 + 1000000000 * (coalesce(c.c, 0) + 1) // (g.n + g.v) AS HUGEINT) AS p
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM chances a JOIN chances b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
terms AS (
  SELECT c.lang, c.source, c.term AS item, (p - q) * (p - q) // q AS value
  FROM chances c JOIN (
    SELECT lang, term, CAST(1 + 1000000000 * (c + 1) // (n + v) AS HUGEINT) AS q FROM kept JOIN sizes USING (lang)
  ) l USING (lang, term)
  WHERE c > 0 AND p > q
),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL SELECT lang, source, 'term', item, value FROM terms
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
