"""A trained parser for free-text address lines with units, fractions, number ranges and misspellings.

Manually parsed lines provide a role label for each token, and a classifier learns to predict it from context.
"""

from dataclasses import dataclass
from itertools import cycle

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.address import DIRECTIONS, STREET_TYPES
from platbook.functions.text import normalize_whitespace
from platbook.operators.skew import skew_join
from platbook.schemas import TEXT, build_schema
from platbook.sources.frames import create_local_dataframe
from platbook.sources.scratch import materialize

ADDRESS_PARTS = [
    "house_number",
    "number_suffix",
    "range_end",
    "direction",
    "street_name",
    "street_type",
    "unit",
]

# Token roles. NUMBER covers a whole phrase such as '12 1/2' or '40 TO 44'.
OTHER, NUMBER, DIRECTION, NAME, TYPE, UNIT = range(6)

# Common spellings of directions and street types mapped to their abbreviations, plus unit designators and names.
DIRECTION_FORMS = DIRECTIONS | {abbr: abbr for abbr in DIRECTIONS.values()}
TYPE_FORMS = (
    STREET_TYPES
    | {abbr: abbr for abbr in [*STREET_TYPES.values(), "WAY"]}
    | {"STR": "ST", "AV": "AVE"}
)
UNIT_WORDS = ["APT", "APARTMENT", "UNIT", "STE", "SUITE", "RM", "#"]
UNIT_NAMES = ["REAR", "FRONT", "UPPER", "LOWER", "BSMT"]

# Number of hashed features per role. Hashing keeps the model size fixed without dropping any feature.
HASH_BUCKETS = 2**15


@dataclass(frozen=True)
class AddressParser:
    tagger: PipelineModel

    @classmethod
    def train(cls, labels: DataFrame) -> "AddressParser":
        """Train on `line_text` and its `ADDRESS_PARTS`, ignoring unlabelled lines and parts not found in their line."""
        labelled = (
            labels.select("line_text", *ADDRESS_PARTS)
            .dropna()
            .unionByName(_build_seed_examples(labels.sparkSession))
        )
        aligned = _with_token_roles(
            materialize(
                labelled.withColumn("words", _tokenize(_normalize(F.col("line_text"))))
            )
        )
        patterns = aligned.groupBy(
            F.transform("words", _mask_numbers).alias("words"), "roles"
        ).count()
        grouped_tokens = _with_context_features(patterns).groupBy(
            "context", F.get("roles", "position").alias("label")
        )
        examples = materialize(
            grouped_tokens.agg(F.sqrt(F.sum("count")).alias("weight"))
        )
        stages = [
            HashingTF(
                inputCol="context", outputCol="features", numFeatures=HASH_BUCKETS
            ),
            LogisticRegression(
                weightCol="weight",
                regParam=1e-4,
                standardization=False,
                maxIter=40,
                tol=1e-4,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(examples.dropna()))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each distinct non-empty `line` into `ADDRESS_PARTS`, with the lowest `confidence` among its tokens.

        Missing parts are ''. Directions and types are abbreviated, and the street name keeps its original spelling.
        """
        text = _normalize(F.col("line"))
        tokenized = (
            lines.select("line")
            .distinct()
            .withColumns({"words": _tokenize(text), "pattern": _mask_numbers(text)})
        )
        tokenized = materialize(tokenized.withColumn("pattern_id", F.md5("pattern")))

        def tokens_with_role(role: int) -> Column:
            return F.filter(
                "words", lambda _, position: F.get("roles", position) == role
            )

        number = F.array_join(tokens_with_role(NUMBER), " ")
        parts = [
            F.regexp_extract(number, "^[0-9]+", 0),
            F.regexp_extract(number, r"^[0-9]+[ -]?(1/2|[A-Z])\b", 1),
            F.regexp_extract(number, r"^[0-9]+(?:-| [^0-9 ]+ )([0-9]++)(?!/)", 1),
            _short_form(F.get(tokens_with_role(DIRECTION), 0), DIRECTION_FORMS),
            F.array_join(tokens_with_role(NAME), " "),
            _short_form(F.get(tokens_with_role(TYPE), 0), TYPE_FORMS),
            F.array_join(tokens_with_role(UNIT), " "),
        ]
        tagged = skew_join(tokenized, self._tagged(tokenized), ["pattern_id"], "inner")
        return materialize(
            tagged.select("line", *parts, "confidence").toDF(
                "line", *ADDRESS_PARTS, "confidence"
            )
        )

    def _tagged(self, tokenized: DataFrame) -> DataFrame:
        """Predict the token `roles` of each pattern, with the lowest confidence among its tokens."""
        patterns = tokenized.select("pattern_id", "pattern").distinct()
        features_df = _with_context_features(
            patterns.select("pattern_id", _tokenize(F.col("pattern")).alias("words"))
        )
        predictions = self.tagger.transform(features_df)
        return predictions.groupBy("pattern_id").agg(
            F.sort_array(F.collect_list(F.struct("position", "prediction")))[
                "prediction"
            ].alias("roles"),
            F.round(F.min(F.array_max(vector_to_array(F.col("probability")))), 2).alias(
                "confidence"
            ),
        )


def _normalize(text: Column) -> Column:
    """Uppercase, strip periods, split off commas, parentheses and '#', and join ranges like '12 - 14' into one token."""
    cleaned = F.regexp_replace(F.regexp_replace(F.upper(text), r"\.", ""), "½", " 1/2")
    spaced = F.regexp_replace(
        F.regexp_replace(cleaned, "([,#()])", " $1 "),
        r"(?<=[0-9])\s*-\s*(?=[0-9])",
        "-",
    )
    return F.coalesce(normalize_whitespace(spaced), F.lit(""))


def _mask_numbers(text: Column) -> Column:
    """Mask numbers as '9' so addresses on a street share a pattern. Runs of 5+ digits (zip codes) keep their length."""
    return F.regexp_replace(
        F.regexp_replace(text, "[0-9]", "9"), "(?<!9)9{1,4}(?!9)", "9"
    )


def _tokenize(normalized: Column) -> Column:
    return F.array_remove(F.split(normalized, " "), "")


def _closest_form(word: Column, forms: dict[str, str]) -> Column:
    """Return the closest form's edit distance (`edits`) and abbreviation (`short`). Ties go to the longest form."""

    def distance(form: Column, abbr: Column) -> Column:
        return F.struct(
            F.levenshtein(word, form).alias("edits"),
            -F.length(form),
            abbr.alias("short"),
        )

    spellings, abbreviations = (
        F.split(F.lit(" ".join(words)), " ") for words in (forms, forms.values())
    )
    return F.array_min(F.zip_with(spellings, abbreviations, distance))


def _short_form(word: Column, forms: dict[str, str]) -> Column:
    return F.when(word.isNotNull(), _closest_form(word, forms)["short"]).otherwise("")


def _token_type(word: Column) -> Column:
    """Classify a masked token without using its context."""
    is_symbolic = word.rlike("[9/]") | ~word.rlike(r"\p{L}.*\p{L}")
    return (
        F.when(word.isin(*DIRECTION_FORMS), "direction")
        .when(word.isin(*TYPE_FORMS), "type")
        .when(word.isin(*UNIT_WORDS), "unit_word")
        .when(word.isin(*UNIT_NAMES), "unit_name")
        .when(is_symbolic, F.regexp_replace(word, r"\p{L}", "A"))
        .when(
            3 * _closest_form(word, TYPE_FORMS)["edits"] <= F.length(word),
            "nearly_type",
        )
        .otherwise("word")
    )


def _with_context_features(lines: DataFrame) -> DataFrame:
    """Explode each line's masked `words` into one row per `position` and `word`, with its `context` features."""
    position = F.col("position")
    tokens, types = (
        {
            offset: F.coalesce(F.get(name, position + offset), F.lit(""))
            for offset in range(-2, 3)
        }
        for name in ("words", "kinds")
    )
    preceding_types, following_types = (
        F.array_join(
            F.array_sort(F.array_distinct(F.slice("kinds", start, length))), "+"
        )
        for start, length in ((F.lit(1), position), (position + 2, F.size("kinds")))
    )
    features = {
        **{f"word{offset}": [tokens[offset]] for offset in tokens},
        **{f"kinds{offset}": [types[0], types[offset]] for offset in types},
        **{
            f"run{offset}": [types[offset - 1], types[offset], types[offset + 1]]
            for offset in (-1, 0, 1)
        },
        "size": [types[-1], types[0], F.least(F.length(tokens[0]), F.lit(7))],
        "word_before": [tokens[0], types[1]],
        "word_after": [types[-1], tokens[0]],
        "passed": [types[0], preceding_types],
        "ahead": [types[0], following_types],
    }
    context = F.array(
        *(F.concat_ws("|", F.lit(name), *values) for name, values in features.items())
    )
    with_types = lines.withColumn("kinds", F.transform("words", _token_type))
    exploded = with_types.select("*", F.posexplode("words").alias("position", "word"))
    return exploded.withColumn("context", context).drop("words", "kinds")


def _with_token_roles(labels: DataFrame) -> DataFrame:
    """Align the labelled parts with each line's `words`. `roles` is null if the name or number is not found."""
    positions = F.transform("words", lambda _, position: position)
    has_part = {part: (F.col(part) != "").cast("int") for part in ADDRESS_PARTS}
    name_tokens = _tokenize(F.col("street_name"))
    name_start = F.col("name_at")
    number_start = F.col("number_at")
    street_start = name_start - has_part["direction"]
    name_end = name_start + F.size(name_tokens)

    def is_name_start(position: Column) -> Column:
        direction_matches = (has_part["direction"] == 0) | F.get(
            "words", position - 1
        ).startswith(F.col("direction"))
        return (
            F.slice("words", position + 1, F.size(name_tokens)) == name_tokens
        ) & direction_matches

    def is_number_start(position: Column) -> Column:
        digits = F.regexp_extract(F.get("words", position), "^[0-9]++(?!/)", 0)
        return (
            (position < street_start)
            & (digits != "")
            & (digits == F.col("house_number"))
        )

    def assign_role(word: Column, position: Column) -> Column:
        return (
            F.when(position.between(name_start, name_end - 1), NAME)
            .when(position.between(street_start, name_start - 1), DIRECTION)
            .when(
                position.between(name_end, name_end + has_part["street_type"] - 1), TYPE
            )
            .when(position.between(number_start, street_start - 1), NUMBER)
            .when(word == F.col("unit"), UNIT)
            .otherwise(OTHER)
        )

    aligned = labels.withColumn(
        "name_at", F.array_min(F.filter(positions, is_name_start))
    )
    aligned = aligned.withColumn(
        "number_at", F.array_max(F.filter(positions, is_number_start))
    )
    is_aligned = name_start.isNotNull() & (
        number_start.isNotNull() | (has_part["house_number"] == 0)
    )
    return aligned.withColumn(
        "roles", F.when(is_aligned, F.transform("words", assign_role))
    )


def _build_seed_examples(spark: SparkSession) -> DataFrame:
    """Build synthetic examples covering the postal vocabulary, which a small labelled set may not fully cover."""
    rows = []
    directions = cycle(DIRECTION_FORMS.items())
    for (street_type, type_abbr), (direction, direction_abbr), unit in zip(
        TYPE_FORMS.items(), directions, cycle(UNIT_WORDS)
    ):
        rows += [
            (
                f"12 {direction} ELM {street_type} {unit} 3",
                "12",
                "",
                "",
                direction_abbr,
                "ELM",
                type_abbr,
                "3",
            ),
            (
                f"12 1/2 RED MAPLE {street_type}",
                "12",
                "1/2",
                "",
                "",
                "RED MAPLE",
                type_abbr,
                "",
            ),
            (
                f"12-14 {direction} {street_type}",
                "12",
                "",
                "14",
                "",
                direction,
                type_abbr,
                "",
            ),
        ]
    return create_local_dataframe(
        spark, rows, build_schema(**dict.fromkeys(["line_text", *ADDRESS_PARTS], TEXT))
    )
