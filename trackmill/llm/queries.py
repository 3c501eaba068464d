"""Entry points that run each corpus operator, with production settings, on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm import lm_scoring
from trackmill.llm.corpus import held_out, read_table, get_tokenizer_path
from trackmill.llm.decontamination import find_contamination
from trackmill.llm.lattice import PieceModel
from trackmill.llm.licence_scan import scan_licences
from trackmill.llm.line_dedup import dedup_lines
from trackmill.llm.near_dedup import group_near_duplicates
from trackmill.llm.packing import pack_documents
from trackmill.llm.quality import evaluate_quality
from trackmill.llm.secret_scan import (
    BASE_PATTERNS,
    MODEL_KIND,
    fit_secret_model,
    scan_secrets,
)
from trackmill.llm.toxicity import fit_toxicity, score_toxicity
from trackmill.llm.warc.pages import archive_pages, list_archived_pages
from trackmill.sources.storage import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
# Boundaries this tokenizer never merges across: after a digit, and between punctuation and a letter or digit.
PACKING_WORD_BREAKS = (
    r"(?<=[0-9])(?=[!-~])|(?<=[.,;:/=+_&%，。、-])(?=[0-9A-Za-z\u4e00-\u9fa5])"
)
END_OF_DOCUMENT_ID = 2
SCORING_VOCABULARY = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATE_SIMILARITY = 0.85


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line passage that occurs earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one third of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=3)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").cast("bigint").alias("n_hits"),
        "n_quoted",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack the given documents and return the pieces, including their ``ids`` and ``ids_crc32``."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(
        docs,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        by_word=True,
        word_breaks=PACKING_WORD_BREAKS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a similarity threshold of 0.85 and flag the document to keep in each cluster."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out one fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=5)
    word_counts = lm_scoring.count_words(docs.filter(~is_held_out))
    model = lm_scoring.adapt_pieces(
        PieceModel.from_sentencepiece(get_tokenizer_path(SCORING_VOCABULARY)),
        word_counts,
    )
    return lm_scoring.score_documents(docs, model, word_counts).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(word_counts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the per-language cutoff fitted on the labels."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "severity",
        "cutoff",
        "worst_rule",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and list the records."""
    output_dir = output or create_scratch_folder(spark)
    archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    return list_archived_pages(spark, output_dir)


def build_secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Locate secrets in each document using the base patterns and a model trained on labelled ``findings``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [pattern.kind for pattern in BASE_PATTERNS]
    return scan_secrets(docs, fit_secret_model(findings)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_spans(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        F.size(filter_spans(MODEL_KIND)).cast("bigint").alias("n_model"),
        "n_candidates",
        F.array_max("spans.probability").alias("top_probability"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the restriction level of the strictest one."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining the fields of each span with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
