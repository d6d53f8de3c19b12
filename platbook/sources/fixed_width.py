"""Parser for headerless fixed-width files."""

from collections.abc import Sequence
from itertools import accumulate, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.schemas import PERIOD, TEXT, LONG, build_schema
from platbook.sources.frames import quoted, ensure_min_partitions
from platbook.sources.manifest import Delivery, with_delivery_metadata

LINE_SCHEMA = build_schema(line_id=LONG, file_path=TEXT, line_text=TEXT)
PADDING = " \t"


def _get_field_spans(
    delivery: Delivery, fields: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the 1-based start position and width of each field in the delivery's layout."""
    layout = delivery.spec["widths"]
    starts = accumulate((width for width, _ in layout), initial=1)
    spans = {name: (start, width) for (width, name), start in zip(layout, starts)}
    if missing := [name for name in fields if name not in spans]:
        raise ValueError(
            f"The layout of {delivery.file_path} lacks the fields {missing}"
        )
    return [spans[name] for name in fields]


def parse_fixed_width(
    lines_df: DataFrame, deliveries: Sequence[Delivery], fields: Sequence[str]
) -> DataFrame:
    """Parse `fields` from each line into string columns and add the delivery's period.

    Widths are in characters. Padding is trimmed, and fields that are empty or start past the end of the line
    are null. Blank lines, lines from files not in `deliveries` and unrequested fields are dropped.
    """
    spans = [_get_field_spans(delivery, fields) for delivery in deliveries]
    enriched_df = with_delivery_metadata(
        ensure_min_partitions(lines_df).where(
            F.ltrim("line_text", F.lit(PADDING)) != ""
        ),
        deliveries,
        starts=[[start for start, _ in layout] for layout in spans],
        widths=[[width for _, width in layout] for layout in spans],
    )

    # Character offsets require scanning from the start of the line, while byte offsets are constant time. Nearly
    # all lines are ASCII without tabs, and slicing those as bytes takes about half the time.
    line = F.col("line_text")
    is_plain_ascii = (F.length(line) == F.octet_length(line)) & ~line.contains("\t")
    enriched_df = enriched_df.withColumn(
        "plain_bytes", F.when(is_plain_ascii, line.cast("binary"))
    )

    def build_field_expr(index: int, name: str) -> str:
        span = f"starts[{index}], widths[{index}]"
        bytes_expr = f"trim(string(substring(plain_bytes, {span})))"
        text_expr = f"btrim(substring(line_text, {span}), '{PADDING}')"
        return f"nullif(coalesce({bytes_expr}, {text_expr}), '') AS {quoted(name)}"

    return enriched_df.selectExpr(
        *map(quoted, lines_df.columns),
        *starmap(build_field_expr, enumerate(fields)),
        *PERIOD,
    )
