"""Built-in reports: each runs one operator on a corpus directory and summarizes every document."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from orderflow.llm import chat
from orderflow.llm.corpus import read_table
from orderflow.llm.decontamination import find_contamination
from orderflow.llm.jaccard import find_near_duplicate_groups
from orderflow.llm.language import identify_languages, train_language_model
from orderflow.llm.licenses import scan_licenses, train_license_model
from orderflow.llm.mixing import plan_mixture
from orderflow.llm.quality import fit_reference_histograms, evaluate_quality
from orderflow.llm.substrings import remove_repeated_passages
from orderflow.llm.token_shards import write_token_shards
from orderflow.llm.toxicity import score_toxicity, train_toxicity_model
from orderflow.session import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_SCALE = 1.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def get_reference_sql(name: str) -> str:
    """Return the DuckDB query that computes the exactly specified columns of report ``name``."""
    return (files("orderflow.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse each back from its windows, and hash its turns and loss targets.

    Single-segment conversations are hashed before the shuffle. A digest needs its entire input, so
    unlike formatting, this check collects all segments of a longer conversation in a single task.
    """
    text = col("text")
    new_turns = F.filter(chat.parse_turns(text), lambda _, i: i >= col("n_repeated"))
    lines = transform(
        new_turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    loss_text = chat.extract_loss_text(text, col("loss_spans"))
    parsed_window = struct("part", lines.alias("turns"), loss_text.alias("targets"))
    by_segment = chat.format_conversations(turns).groupBy(
        "conv_id", "segment", "is_long"
    )
    segments = by_segment.agg(
        sort_array(collect_list(parsed_window)).alias("windows"),
        F.sum(length(text)).alias("formatted_chars"),
    )

    def compute_digest(segment_text: Column) -> Column:
        is_long = col("is_long")
        payload = (
            when(is_long, segment_text).otherwise(sha2(segment_text, 256)).alias("sent")
        )
        concatenated = concat_ws(
            "", sort_array(collect_list(struct("segment", payload)))["sent"]
        )
        return when(is_long, sha2(concatenated, 256)).otherwise(concatenated)

    segment_turns = flatten("windows.turns")
    targets = concat_ws("", "windows.targets")
    conversations = segments.groupBy("conv_id", "is_long").agg(
        F.sum(size(segment_turns)).alias("n_turns"),
        compute_digest(concat_ws("", segment_turns)).alias("turns_sha256"),
        F.sum(length(targets)).alias("loss_chars"),
        compute_digest(targets).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum(size("windows")).alias("n_windows"),
    )
    return conversations.drop("is_long")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the word 13-grams found in earlier documents."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predicted = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mixture 1.5 times the size of the corpus."""
    return plan_mixture(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIXTURE_SCALE
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and return each document's offset and checksum."""
    return token_checksums(read_table(spark, data_dir, "documents"))


def token_checksums(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to ``path`` or a scratch folder, then read back and checksum each document.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = path or create_scratch_folder(docs.sparkSession)
    stored_docs = write_token_shards(
        docs, path, tokenizer_path, END_ID, word_by_word=True
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), train_license_model()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model).withColumn(
        "predicted", col("toxic").cast("int")
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against reference histograms fitted on this corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_reference_histograms(docs))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by 85% Jaccard similarity of four-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), 4, 85)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


REPORTS = (
    deduplicated_passages,
    predicted_languages,
    source_mixture,
    tokenized_documents,
    benchmark_overlaps,
    document_licenses,
    toxicity_scores,
    quality_verdicts,
    duplicate_groups,
)
