import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from platbook.operators.validation import SchemaError, SchemaValidation
from platbook.schemas import DATE, GEOCODE_RESULTS, LONG, build_schema
from platbook.sources import delimited, fixed_width
from platbook.sources.folder import DataFolder
from platbook.sources.inbox import FileInbox, TableInbox
from platbook.sources.lines import read_lines
from platbook.sources.manifest import SALE_FEED, Delivery
from platbook.transforms.deliveries import REFUSE, load_action, sales_mapping_check
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    collect_sorted_rows,
    write_delivery_files,
)

Q2_2024 = date(2024, 4, 1), date(2024, 6, 30)
Q3_2024 = date(2024, 7, 1), date(2024, 9, 30)


def test_parses_each_fixed_width_file_with_its_own_layout(spark):
    deliveries = [
        Delivery("a", *Q2_2024, {"widths": [[4, "zip"], [2, "unused"], [3, "name"]]}),
        Delivery("b", *Q3_2024, {"widths": [[3, "name"], [4, "zip"]]}),
    ]
    raw_lines = [
        ("a", "0042??NA surplus"),
        ("a", "\t7"),
        ("a", " \t "),
        ("b", "É𝄞X0001"),
        ("unlisted", "0042??OAK"),
    ]
    lines = create_dataframe(
        spark,
        fixed_width.LINE_SCHEMA,
        [(line_id, *line) for line_id, line in enumerate(raw_lines)],
    )
    parsed = fixed_width.parse_fixed_width(lines, deliveries, ["zip", "name"])
    assert collect_sorted_rows(
        parsed, "line_id", "zip", "name", "start_date", "end_date"
    ) == [
        (0, "0042", "NA", *Q2_2024),
        (1, "7", None, *Q2_2024),
        (3, "0001", "É𝄞X", *Q3_2024),
    ]
    with pytest.raises(ValueError, match="lacks the fields"):
        fixed_width.parse_fixed_width(lines, deliveries, ["unused"])


def test_well_formed_csv_records_round_trip(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a ,"\\\n\r#é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(2000)
    ]

    def to_csv_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    delivery = Delivery(
        "f",
        *Q2_2024,
        {"renames": {"C, last": "c", "A": "a"}},
        header=("A", "Extra", "C, last"),
    )
    raw_records = [
        (record_id, "f", to_csv_record(row)) for record_id, row in enumerate(rows)
    ] + [(-1, "f", "short"), (-2, "f", "")]
    records = create_dataframe(
        spark, "record_id long, file_path string, record_text string", raw_records
    )
    expected = [(-1, "short", None)] + [
        (record_id, a or None, c or None) for record_id, (a, _, c) in enumerate(rows)
    ]
    assert (
        collect_sorted_rows(
            delimited.split_records(records, [delivery], ["a", "c"]),
            "record_id",
            "a",
            "c",
        )
        == expected
    )


def test_file_and_table_inboxes_return_same_rows(spark, tiny_data, tmp_path):
    root = write_delivery_files(tiny_data, tmp_path / "100% [new] files")
    file_inbox = FileInbox(spark, root, root)
    table_inbox = TableInbox(DataFolder(spark, tiny_data))
    assert_rows_equal(
        file_inbox.address_text().drop("line_id"),
        table_inbox.address_text().drop("line_id"),
    )
    assert file_inbox.deliveries(SALE_FEED) == table_inbox.deliveries(SALE_FEED)
    readable = [
        delivery
        for delivery in file_inbox.deliveries(SALE_FEED)
        if not delivery.missing_headers
    ]
    assert_rows_equal(
        file_inbox.sale_text(readable).drop("record_id"),
        table_inbox.sale_text(readable).drop("record_id"),
    )


def test_reads_delivery_directory_with_compressed_part_files(spark, tmp_path):
    (tmp_path / "spring").mkdir()
    (tmp_path / "spring" / "1.dat.gz").write_bytes(gzip.compress(b"a\r\nb\r\n"))
    (tmp_path / "spring" / "2 + 3.dat").write_text("c")
    (tmp_path / "summer.dat").write_text("d\n")
    deliveries = [
        Delivery("spring", *Q2_2024, {}),
        Delivery("summer.dat", *Q3_2024, {}),
    ]
    lines = read_lines(spark, str(tmp_path), deliveries)
    assert collect_sorted_rows(
        lines, "line_text", "file_path", "source_file", "line_id"
    ) == [
        ("a", "spring", "spring/1.dat.gz", 1),
        ("b", "spring", "spring/1.dat.gz", 2),
        ("c", "spring", "spring/2 + 3.dat", 1),
        ("d", "summer.dat", "summer.dat", 1),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_when_file_is_split_across_partitions(
    spark, tmp_path, line_end
):
    rng = random.Random(2)
    text = f"A,B{line_end}"
    expected = []
    for _ in range(1_000):
        row = [
            "".join(rng.choices(["a", ",", '"', "\n", "\r\n"], k=3)) for _ in range(2)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        expected.append((text.count("\n") + 1, *row))
        text += buffer.getvalue().removesuffix("\r\n") + line_end
    (tmp_path / "f.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    deliveries = [
        Delivery("f.csv", *Q2_2024, {"renames": {"A": "a", "B": "b"}}, ("A", "B"))
    ]
    assert (
        read_lines(session, str(tmp_path), deliveries)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )
    records = delimited.split_records(
        delimited.read_records(session, str(tmp_path), deliveries),
        deliveries,
        ["a", "b"],
    )
    assert collect_sorted_rows(records, "record_id", "a", "b") == expected


def test_unbalanced_quote_does_not_affect_other_records(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        'A,B\nPIPE 12",x\n"two\nlines",y\n"never closed,z\nlast,w\n'
    )
    records = delimited.read_records(
        spark, str(tmp_path), [Delivery("f.csv", *Q2_2024, {})]
    )
    assert collect_sorted_rows(records, "record_id") == [(2,), (3,), (5,), (6,)]


def test_rejects_part_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "1.csv").write_text("A,B\nseller,buyer\n")
    (tmp_path / "parts" / "2.csv").write_text("B,A\nbuyer,seller\n")
    delivery = Delivery("parts", *Q2_2024, {"renames": {"A": "a", "B": "b"}})
    (delivery_with_headers,) = delimited.with_file_headers(
        spark, str(tmp_path), [delivery]
    )
    assert delivery_with_headers.faults(["a", "b"]) == [
        "its parts have different headers"
    ]
    assert load_action(delivery_with_headers, {}) == REFUSE


def test_validates_mapping_output_columns(spark):
    spec = {
        "renames": {"A": "a", "B": "b", "C": "c"},
        "out_cols": ["a", "c", "typo", "start_date"],
    }
    delivery = Delivery("f", *Q2_2024, spec, header=("Note", "A", "B"))
    assert delivery.faults(["a", "b", "c"]) == [
        "it lacks the columns ['C']",
        "its mapping has unknown output columns ['typo']",
    ]
    records = create_dataframe(
        spark,
        "file_path string, record_text string",
        [("f", ' ,x,""'), ("f", ",x"), ("other", "x,x,x")],
    )
    assert collect_sorted_rows(
        sales_mapping_check([delivery], records, ["a", "b", "c", "start_date"]).drop(
            "file_path"
        )
    ) == [
        (None, "Note", "dropped", 1, 1),
        ("a", "A", "mapped", 2, 2),
        ("b", "B", "omitted", 3, 0),
        ("c", "C", "missing", None, 0),
        ("start_date", None, "stamped", None, 0),
        ("typo", None, "unknown", None, 0),
    ]


def test_validation_modes(spark):
    # The invalid values are synthetic.
    rows = [(1, "07", None), (2, "12X", "00/00/0000"), (3, "x", "2024-04-01")]
    df = create_dataframe(spark, "id int, stop string, day string", rows)
    validation = SchemaValidation(df, build_schema(stop=LONG, day=DATE))
    assert collect_sorted_rows(validation.accepted()) == [(1, 7, None)]
    assert collect_sorted_rows(validation.lenient()) == [
        (1, 7, None),
        (2, None, None),
        (3, None, Q2_2024[0]),
    ]
    assert collect_sorted_rows(validation.violations("id")) == [
        (2, "day", "00/00/0000", "date"),
        (2, "stop", "12X", "bigint"),
        (3, "stop", "x", "bigint"),
    ]
    with pytest.raises(Exception, match="stop must be bigint, found '(12X|x)'"):
        validation.strict().select("id").collect()
    with pytest.raises(SchemaError, match="route"):
        SchemaValidation(df, build_schema(route=LONG))


def test_geocode_keys_must_be_non_null_integers(spark):
    schema = "address_key double, latitude string, longitude int, geocode_method string, confidence float"
    df = create_dataframe(
        spark, schema, [(1.0, "41.5", -38, None, 0.5), {"address_key": 1.5}, {}]
    )
    validation = SchemaValidation(df, GEOCODE_RESULTS)
    assert collect_sorted_rows(validation.accepted()) == [(1, 41.5, -38.0, None, 0.5)]
    assert collect_sorted_rows(validation.violations(), "raw_value") == [
        (None,),
        ("1.5",),
    ]
