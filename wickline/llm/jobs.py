"""Ready-made jobs over a table ``documents`` (``doc_id``, ``text``, ``lang``, ``source``).

Each job takes ``(spark, tables_dir)``, works on all rows and whole texts, and
returns a row per document, or per piece of one. Texts and ids themselves are
replaced by checksums, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.detection import broadcast_if_bounded
from ..plans.workspace import fresh_dir, stage
from ..sources.files import read_table
from . import (
    alignment, embeddings, language, manifest, mixing, near_duplicates, packing, quality, secrets, sharding, token_store, toxicity,
)
from .tokens import tokenizer_file

#: The most labels that are broadcast, at 16 bytes each.
MAX_BROADCAST_LABELS = 2_000_000


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select(*(columns or ("doc_id", "text")))


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests, from its id alone."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all texts as token ids to a new store, and describe each document as read back from it."""
    path = fresh_dir(spark, "token-store")
    docs = _documents(spark, tables_dir)
    token_store.write_token_store(docs, path, tokenizer_file("word_bpe_49k.json"), "dropped", end_id=1)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all texts into sequences of 1024 tokens, and tell where each piece lies."""
    packed = packing.pack_documents(
        _documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), "leading", end_id=2
    )
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each text holds secrets: counts and a checksum of the basic kinds, and the spans of all kinds."""
    found = secrets.find_secrets(_documents(spark, tables_dir))
    basic = [rule.kind for rule in secrets.BASE_RULES]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = written(F.filter("secret_spans", lambda s: s["kind"].isin(basic)))
    return found.select(
        "doc_id", *map(count, basic), F.sha2(base.cast("binary"), 256).alias("base_sha256"), written(F.col("secret_spans")).alias("spans")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 40 shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _documents(spark, tables_dir).select(
        F.col("doc_id").alias("row_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("group"),
    )
    return sharding.assign_shards(rows, 40).select(
        F.col("row_id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each text's language; one document in four is held out from learning."""
    docs = _documents(spark, tables_dir, "doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    languages, table = language.fit_likelihoods(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs.drop("lang"), languages, table)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An order of all documents in which small sources are read up to four times."""
    docs = _documents(spark, tables_dir, "doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=4.0).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each text for toxicity; one document in three is held out from learning."""
    docs = _documents(spark, tables_dir).withColumn("held_out", _fold(3) == 1)
    labels = read_table(spark, tables_dir, "labels").filter(F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # A short list of labels goes to the texts; only with a long one are the texts shuffled.
    labels = broadcast_if_bounded(stage(labels, "toxic-labels"), MAX_BROADCAST_LABELS)
    labelled = stage(docs.filter(~F.col("held_out")).join(labels, "doc_id").select("text", "toxic"), "labelled-texts")
    return toxicity.score_toxicity(docs, labelled).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's measurements, failed rules and verdict under the current policy."""
    ledger = quality.quality_ledger(_documents(spark, tables_dir))
    base = F.lit(quality.policy_mask(1)).cast("long")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(base) != 0).alias("base_failed"), quality.passes().alias("kept"), "failures",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's group of near duplicates."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut each text, and how well its linked tokens agree with those of all texts."""
    found = alignment.align_corpus(
        _documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True
    )
    return found.withColumnRenamed("groups", "groups_sha256")


def dataset_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof in the dataset's hash tree, and a check of a copy that may have lost its line feeds.

    The copy of every document whose id has an even checksum lacks them.
    """
    docs = read_table(spark, tables_dir, "documents")

    def digest(text: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    without = F.when(_fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(without).alias("copy"))
    proven = manifest.build_manifest(rows, "source", "doc_id")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        manifest.fold(F.col("copy"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near copies among those of the same label: how many, their group, and whether it is kept."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))
