"""Dictionary-free named entity recognition, trained on human annotations.

Each word gets a BIO tag (beginning of an entity of some type, inside an entity, or outside) based
on its form and context. Begin tags are then merged with the following inside tags into spans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    count_if,
    get,
    isnotnull,
    lag,
    least,
    left,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from rollcall.functions import text
from rollcall.learning.classifier import DEFAULT_NUM_FEATURES, Classifier
from rollcall.learning.features import build_feature_array, ending, shape
from rollcall.operators.posts import post_fields
from rollcall.session import shuffle_partitions

# Treat compound names such as Day-Lewis and Node.js as a single word.
_COMPOUND = rf"{text.WORD}(?:[-.]?+{text.WORD})*+"

_OUTSIDE_TAG = "outside"
_INSIDE_TAG = "continues"
_BEGIN_TAG_PREFIX = "starts:"


def tag_names(
    annotated: DataFrame, posts: DataFrame, n_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Train on ``annotated`` and return distinct ``sample_id, entity_type, entity`` for ``posts``.

    ``entity`` is a lowercased substring of the title or body. ``n_features`` sets the model size.
    """
    classifier = Classifier.fit(
        _label_words(annotated), penalty=0.3, n_features=n_features
    )
    return _merge_entity_spans(classifier.predict(_extract_word_features(posts)))


def _extract_compounds(source: Column | str) -> Column:
    return regexp_extract_all(source, lit(_COMPOUND), 0)


def _extract_word_features(posts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per word per field, with its preceding ``gap`` and features (``traits``)."""
    n_partitions = shuffle_partitions(posts.sparkSession)
    joined_words = array_join(_extract_compounds("text"), " ")
    fields = post_fields(
        posts.repartition(n_partitions, "sample_id"), "sample_id", *passthrough_cols
    ).withColumns(
        {
            "words": split(text.lower(joined_words), " "),
            "shapes": split(shape(joined_words), " "),
            "gaps": split("text", _COMPOUND),
        }
    )
    words = fields.select("*", posexplode_outer("words").alias("pos", "word")).filter(
        "word != ''"
    )

    def get_at_offset(array_col: str, offset: int) -> Column:
        return coalesce(get(array_col, col("pos") + offset), lit(""))

    prev_word = get_at_offset("words", -1)
    next_word = get_at_offset("words", 1)
    word_shape = get_at_offset("shapes", 0)
    length = least(F.length("word"), lit(12))
    gap_before, gap_after = (
        left(text.trim(get_at_offset("gaps", i)), lit(1)) for i in (0, 1)
    )
    features = build_feature_array(
        word="word",
        opening=left("word", lit(2)),
        short_ending=ending("word", 2),
        ending=ending("word", 3),
        long_ending=ending("word", 4),
        shape=word_shape,
        length=(word_shape, length),
        before=prev_word,
        two_before=(
            get_at_offset("words", -2),
            get_at_offset("shapes", -1),
            word_shape,
        ),
        ending_before=(
            ending(prev_word, 2),
            get_at_offset("shapes", -1),
            gap_before,
            word_shape,
        ),
        after=next_word,
        two_after=(get_at_offset("words", 2), get_at_offset("shapes", 1)),
        shape_before=(
            get_at_offset("shapes", -1),
            get_at_offset("gaps", 0) == " ",
            gap_before,
            word_shape,
        ),
        shape_after=(word_shape, gap_after, get_at_offset("shapes", 1)),
    )
    return words.select(
        "sample_id",
        *passthrough_cols,
        "field",
        "pos",
        "word",
        prev_word.alias("before"),
        get_at_offset("gaps", 0).alias("gap"),
        features.alias("traits"),
    )


def _label_words(annotated: DataFrame) -> DataFrame:
    """Label every occurrence of an annotated word in its post, as annotations have no offsets."""
    annotations = F.filter(
        "marks", lambda x: isnotnull(concat(x.entity_type, x.entity))
    )
    names = transform(
        annotations, lambda x: text.lower(array_join(_extract_compounds(x.entity), " "))
    )
    posts = annotated.withColumns(
        {
            "types": annotations["entity_type"],
            "first_words": transform(names, lambda name: substring_index(name, " ", 1)),
            "names": concat(lit(" "), array_join(names, " | "), lit(" ")),
        }
    )
    bigram = concat_ws(" ", lit(""), "before", "word", lit(""))
    begin_type = get(
        "types", (array_position("first_words", col("word")) - 1).cast("int")
    )
    label = coalesce(
        when(contains("names", bigram), _INSIDE_TAG),
        concat(lit(_BEGIN_TAG_PREFIX), begin_type),
        lit(_OUTSIDE_TAG),
    )
    return _extract_word_features(posts, "types", "first_words", "names").select(
        "traits", label.alias("label")
    )


def _merge_entity_spans(tagged_words: DataFrame) -> DataFrame:
    field_window = Window.partitionBy("sample_id", "field").orderBy("pos")
    label = col("label")
    is_continuation = (label == _INSIDE_TAG) & (
        lag("pos").over(field_window) == col("pos") - 1
    )
    span_tokens = sort_array(collect_list(struct("pos", "label", "gap", "word")))
    token_texts = transform(
        "pieces", lambda token: concat(text.lower(token["gap"]), token["word"])
    )
    first_label = col("pieces")[0]["label"]
    return (
        tagged_words.filter(label != _OUTSIDE_TAG)
        .withColumn("opens", ~coalesce(is_continuation, lit(False)))
        .withColumn("name_no", count_if("opens").over(field_window))
        .groupBy("sample_id", "field", "name_no")
        .agg(span_tokens.alias("pieces"))
        .filter(first_label.startswith(_BEGIN_TAG_PREFIX))
        .select(
            "sample_id",
            substr(first_label, lit(len(_BEGIN_TAG_PREFIX) + 1)).alias("entity_type"),
            text.strip_leading_gap(array_join(token_texts, "")).alias("entity"),
        )
        .distinct()
    )
