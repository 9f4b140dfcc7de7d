"""Jobs that run each operator on a full table in a data directory: `documents`, `labels`, `pages` or `embeddings`.

Jobs return digests instead of large outputs, so results are cheap to store and compare across runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import exact_dedup, packing, sharding, simhash, token_counts, warc
from tillhouse.llm.bpe import BytePairTokenizer
from tillhouse.llm.captures import assemble_captures
from tillhouse.llm.embedding_dedup import ProjectionConfig, near_duplicate_vectors
from tillhouse.llm.examples import TrainingExamples, sample_examples, is_held_out
from tillhouse.llm.quality import train_quality_model
from tillhouse.llm.texts import tokenizer_path, utf8
from tillhouse.llm.toxicity import train_toxicity_model

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_VOCABULARY = "piece_bpe_32k.model"

# Storage per document in addition to its text: the document ID.
_ROW_OVERHEAD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class LabelConfig:
    """Classifier settings: the target column in `labels`, the held-out fold and the threshold for predicting label 1.

    Training reads at most `rows_per_class` documents and `bytes_per_class` of text for each label.
    """

    column: str
    folds: int
    held_out_fold: int
    threshold: float
    rows_per_class: int
    bytes_per_class: int = 16 << 20

    def held_out(self) -> Column:
        """Return a boolean column that is true when `doc_id` is in the held-out evaluation fold."""
        return is_held_out("doc_id", self.folds, self.held_out_fold)

    def examples(self, spark: SparkSession, data_dir: str) -> TrainingExamples:
        """Sample training examples from the `documents` and `labels` tables, excluding the held-out fold."""
        docs, labels = (
            read_table(spark, data_dir, name) for name in ("documents", "labels")
        )
        limits = {
            "rows_per_class": self.rows_per_class,
            "bytes_per_class": self.bytes_per_class,
        }
        return sample_examples(
            docs, labels.filter(~self.held_out()), self.column, **limits
        )

    def report(self, docs: DataFrame, score: Column) -> DataFrame:
        """Return `doc_id`, `held_out`, `score` and the `predicted` label for each document."""
        scored = docs.select(
            "doc_id", self.held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )


QUALITY = LabelConfig(
    "quality", folds=3, held_out_fold=1, threshold=0.5, rows_per_class=2000
)
TOXICITY = LabelConfig(
    "toxic", folds=4, held_out_fold=2, threshold=0.3, rows_per_class=4000
)


def quality_score(
    spark: SparkSession, data_dir: str, labelling: LabelConfig = QUALITY
) -> Column:
    """Train on the labelled documents and return the probability that the `text` column is high quality."""
    return train_quality_model(labelling.examples(spark, data_dir)).score(spark, "text")


def toxicity_score(
    spark: SparkSession, data_dir: str, labelling: LabelConfig = TOXICITY
) -> Column:
    """Train on the labelled documents and return the probability that the `text` column is toxic."""
    return train_toxicity_model(labelling.examples(spark, data_dir)).score("text")


def score_quality(
    spark: SparkSession, data_dir: str, *, labelling: LabelConfig = QUALITY
) -> DataFrame:
    """Return the quality score, predicted label and held-out flag for each document."""
    return labelling.report(
        read_table(spark, data_dir, "documents"),
        quality_score(spark, data_dir, labelling),
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, *, labelling: LabelConfig = TOXICITY
) -> DataFrame:
    """Return the toxicity score, predicted label and held-out flag for each document."""
    return labelling.report(
        read_table(spark, data_dir, "documents"),
        toxicity_score(spark, data_dir, labelling),
    )


def packing_layout(
    docs: DataFrame,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and the CRC-32 of its token IDs."""
    tokenizer = BytePairTokenizer(
        docs.sparkSession, tokenizer_path(BYTE_LEVEL_VOCABULARY, tokenizer_dir)
    )
    chunks = packing.chunk_documents(docs, tokenizer, capacity, end_id=end_id)
    digests = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_chunks(digests, capacity)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the `packing_layout` of the `documents` table."""
    docs = read_table(spark, data_dir, "documents")
    return packing_layout(
        docs, capacity=capacity, end_id=end_id, tokenizer_dir=tokenizer_dir
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because adding a shard recomputes every boundary.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8("text")).cast("bigint") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        sharding.content_key("text", "doc_id").alias("key"),
    )
    return sharding.shard_by_bytes(
        docs, F.col("key"), F.col("size"), shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token IDs and decoded text."""
    tokenizer = BytePairTokenizer(
        spark, tokenizer_path(BYTE_LEVEL_VOCABULARY, tokenizer_dir)
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID among its transitive near duplicates."""
    settings = simhash.SimHashConfig(shingle_words, max_distance)
    clustered = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), settings
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID to keep and the duplicate group size for each document, matching on whitespace-normalized text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def find_similar_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= `threshold` and its component's representative."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), ProjectionConfig(threshold)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new or scratch directory, then read them back and summarize each page.

    Size and digest are computed from the archived payload. Revisit records use the original record's payload.
    """
    records = warc.read_records(
        spark, warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    )
    page_id = F.regexp_substr(
        F.col("payload").cast("string"), F.lit(r"(?<=page-id: )-?\d+")
    ).cast("bigint")
    record_summaries = records.select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        F.when(F.col("record_type") == "metadata", page_id).alias("page_id"),
    )
    return assemble_captures(record_summaries).selectExpr(
        "metadata[0].page_id AS page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "coalesce(original.response, response).payload_digest AS payload_digest",
        "response.record_type",
        "original.metadata[0].page_id AS refers_to",
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, over-limit flag and characters within `limit`."""
    counter = token_counts.TokenCounter(
        spark, tokenizer_path(SENTENCEPIECE_VOCABULARY, tokenizer_dir)
    )
    doc_counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.length(utf8("text")).cast("bigint").alias("n_bytes"),
        counter.prefix_counts("text").alias("counts"),
    )
    return doc_counts.select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens("counts").alias("n_tokens"),
        (token_counts.total_tokens("counts") > limit).alias("over_limit"),
        token_counts.longest_prefix("counts", limit).alias("chars_within_limit"),
    )
