"""Token feature extraction for the named entity tagger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    lower,
    posexplode,
    struct,
    substr,
    transform,
    upper,
    when,
)

from threadlake.functions.arrays import array_shift
from threadlake.operators.rows import prevent_expression_inlining

SENTENCE_ENDS = (".", "!", "?", "...")
CONTEXT_OFFSETS = {"left2": -2, "left1": -1, "token": 0, "right1": 1, "right2": 2}

# Each template combines attributes of a token and its neighbours. `word` is the lowercased token
# and `shape` its capitalisation pattern. `frame` is the word for lowercase words and the shape
# otherwise, so that it captures context independently of the specific entity.
FEATURE_TEMPLATES = (
    "token.word",
    "token.word, right1.shape",
    "left1.shape, token.word",
    "left1.word, token.shape",
    "token.shape, right1.word",
    "left2.word, left1.shape, token.shape",
    "token.shape, right1.shape, right2.word",
    "left2.frame, left1.frame, token.shape, right1.shape",
    "left1.shape, token.shape, right1.frame, right2.frame",
    "left1.frame, token.shape, right1.frame",
)
# The shapes of a token and of its two neighbours.
SHAPE_CONTEXT_TEMPLATE = "left1.shape, token.shape, right1.shape"


def tokens_with_context(texts: DataFrame, *aligned_cols: str) -> DataFrame:
    """Explode `tokens` into rows with `id`, position `at`, `word` and shape context `setting`.

    The rows also include the context columns required by `hash_token_features`. The arrays named
    in `aligned_cols` are exploded alongside the tokens.
    """
    featurized = prevent_expression_inlining(
        texts.withColumn("tokens", transform("tokens", _build_token_features)), "id"
    )
    shifted = (
        array_shift(col("tokens"), offset).alias(name)
        for name, offset in CONTEXT_OFFSETS.items()
    )
    row = posexplode(arrays_zip(*shifted, *aligned_cols)).alias("at", "row")
    left2, left1, _, right1, right2 = map(col, CONTEXT_OFFSETS)
    # Mask context across sentence boundaries, since training examples are single sentences.
    context = {
        "left2": when(_continues_sentence(left1) & _continues_sentence(left2), left2),
        "left1": when(_continues_sentence(left1), left1),
        "right1": right1,
        "right2": when(_continues_sentence(right1), right2),
    }
    padding = _build_token_features(lit(""))
    return (
        featurized.select("id", row)
        .select("id", "at", "row.*")
        .withColumns(
            {name: coalesce(features, padding) for name, features in context.items()}
        )
        .withColumns(
            {
                "word": col("token.word"),
                "setting": expr(f"xxhash64({SHAPE_CONTEXT_TEMPLATE})"),
            }
        )
    )


def hash_token_features() -> Column:
    """Hash each of the `FEATURE_TEMPLATES` for a row produced by `tokens_with_context`."""
    return array(
        *(
            expr(f"xxhash64({index}, {template})")
            for index, template in enumerate(FEATURE_TEMPLATES)
        )
    )


def _build_token_features(token: Column) -> Column:
    def build_struct(shape: Column) -> Column:
        frame = when(shape == "x", token).otherwise(shape)
        return struct(
            lower(token).alias("word"), shape.alias("shape"), frame.alias("frame")
        )

    # Spark skips subexpression elimination inside lambdas, so bind the shape to a variable.
    return transform(array(_get_token_shape(token)), build_struct)[0]


def _get_token_shape(token: Column) -> Column:
    """Return 'x', 'X', 'Xx' or 'xX' for a word, '9' for a number, or else the token itself."""
    all_upper = token == upper(token)
    return (
        when(_is_number(token), "9")
        .when(~_has_capital(token), when(all_upper, token).otherwise("x"))
        .when(all_upper, "X")
        .when(_has_capital(substr(token, lit(2))), "xX")
        .otherwise("Xx")
    )


def _continues_sentence(features: Column) -> Column:
    return ~features["word"].isin(*SENTENCE_ENDS)


def _has_capital(token: Column) -> Column:
    return token != lower(token)


def _is_number(token: Column) -> Column:
    return F.ascii(token).between(ord("0"), ord("9"))
