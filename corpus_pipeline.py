"""Convert raw documents to packed training sequences using five ``rollcall.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the columns of ``docs``. Handling of null text, null IDs, duplicate rows and empty
tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rollcall.llm import queries
from rollcall.llm.line_dedup import drop_boilerplate_lines
from rollcall.llm.mixing import mix_sources, repeat_rows
from rollcall.llm.packing import pack_documents
from rollcall.llm.rows import unwrap, wrap
from rollcall.llm.simhash import drop_near_duplicates
from rollcall.llm.text import count_words, prefer_small_batches
from rollcall.sources.tables import repartition_small_input
from rollcall.storage.workspace import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    prefer_small_batches(spark)
    return queries.fit_toxicity(spark, sf_dir).drop_toxic(
        repartition_small_input(docs), queries.TOXICITY_THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``, keeping all documents."""
    pages = wrap(docs, site=col("source"), text=col("text"))
    row_without_text = col("row").withField("text", lit(""))
    cleaned = drop_boilerplate_lines(pages.withColumn("row", row_without_text), "site")
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = expr(
            "if(n_dropped_lines > 0, length(text), row.n_chars)"
        )
    return unwrap(cleaned, updated_columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest ID in each group."""
    prefer_small_batches(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_LENGTH, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    keyed_docs = wrap(docs, doc_id=col("doc_id"), source=col("source"))
    settings = queries.SOURCE_WEIGHTS, queries.MIX_BUDGET, queries.MAX_COPIES
    return unwrap(
        repeat_rows(mix_sources(keyed_docs, count_words("row.text"), *settings))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token IDs a position in a training sequence."""
    prefer_small_batches(spark)
    return pack_documents(
        docs, queries.default_tokenizer(), queries.SEQUENCE_LENGTH, queries.END_ID
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
