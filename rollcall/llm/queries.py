"""Queries that run each operator with its production settings on the tables in a directory."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, size

from rollcall.llm.line_dedup import drop_boilerplate_lines
from rollcall.llm.lm_training import fit_language_model
from rollcall.llm.mixing import mix_sources, cyclic_weights
from rollcall.llm.neighbours import TreeIndex
from rollcall.llm.packing import pack_documents
from rollcall.llm.quality import clean_lines, text_measures
from rollcall.llm.simhash import near_duplicate_groups
from rollcall.llm.text import count_words, prefer_small_batches
from rollcall.llm.toxicity import ToxicityModel
from rollcall.llm.url_filter import build_host_blocklist, apply_url_rules
from rollcall.sources.tables import repartition_small_input
from rollcall.storage.workspace import materialize

SHINGLE_LENGTH = 4
MAX_BIT_DISTANCE = 4

N_FOLDS = 5
TOXICITY_TEST_FOLD = 0
TOXICITY_THRESHOLD = 0.5
LANGUAGE_MODEL_TEST_FOLD = 1

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]
# Hostname keywords that indicate gambling, pornography, pill sales, advertising or spam.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "ads",
    "spam",
)

QUERY_SAMPLE_INTERVAL = 100
N_NEIGHBOURS = 10

SOURCE_WEIGHTS = cyclic_weights((5, 2, 1))
MIX_BUDGET = 1.5
MAX_COPIES = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_tokenizer() -> str:
    """Return the default tokenizer path, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding the test fold's labels."""
    train_labels = read(spark, data_dir, "labels").filter(~_in_fold(TOXICITY_TEST_FOLD))
    return ToxicityModel.fit(_texts(spark, data_dir), train_labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _texts(spark, data_dir), SHINGLE_LENGTH, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    assessment = fit_toxicity(spark, data_dir).assess("text").alias("assessment")
    scored = _texts(spark, data_dir).select("doc_id", assessment)
    return scored.select(
        "doc_id",
        _in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "assessment.score",
        (col("assessment.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("assessment.toxic_words", " ").alias("toxic_words"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass length, repetition and line checks."""
    with_metrics = _texts(spark, data_dir).withColumn("measures", text_measures("text"))
    n_words = col("measures.n_words")
    n_repeated = col("measures.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return clean_lines(with_metrics).select(
        "doc_id",
        "measures.*",
        failed.alias("base_failed"),
        (~failed & col("kept")).alias("kept"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into token sequences and return each chunk's position and checksum."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    packed = pack_documents(
        _texts(spark, data_dir), tokenizer_file, SEQUENCE_LENGTH, END_ID
    )
    return packed.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained without the test fold."""
    texts = _texts(spark, data_dir)
    held_out = _in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = fit_language_model(texts.filter(~held_out))
    return model.score(texts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, using the host blocklist if no rule matches."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return apply_url_rules(
        pages, rules, build_host_blocklist(pages, BLOCKED_HOST_WORDS)
    ).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each source's documents, treating ``source`` as the host."""
    documents = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(documents, "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    neighbours = TreeIndex.build(embeddings).search(query_vectors, N_NEIGHBOURS)
    return neighbours.selectExpr(
        "query_id", "int(rank) AS rank", "vec_id", "distance AS score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mixture of sources."""
    documents = repartition_small_input(read(spark, data_dir, "documents"))
    doc_sizes = materialize(
        documents.select("doc_id", "source", count_words("text").alias("size"))
    )
    mixture = mix_sources(
        doc_sizes, col("size"), SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES
    )
    return mixture.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def _in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    prefer_small_batches(spark)
    return repartition_small_input(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
