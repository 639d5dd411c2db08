"""Tests for reading extracts. All files are synthetic, and some are deliberately malformed."""

import random

import pytest

from duebook.layouts import OBLIGATIONS, PAYMENTS, PHONES, HeaderError
from duebook.models.features import Task
from duebook.models.splits import stratified_split
from duebook.sources.extracts import ExtractError, load_extract, read_extract
from tests.support import assert_same_rows
from tests.work import recorded

PAYMENT_HEADER = '"Cuenta"|Pagos|Estado Pago\n'


def write(directory, text, name="extract.txt"):
    (directory / name).write_bytes(text.encode("latin-1"))
    return str(directory / name)


def with_block_size(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", size)
    return session


def as_line(fields, separator="\t"):
    def quote_field(text):
        needs_quotes = text.startswith('"') or any(
            char in text for char in f"{separator}\r\n"
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return separator.join(map(quote_field, fields))


@pytest.mark.parametrize("block_size", ["97", "128m"])
def test_loads_arbitrary_text_in_file_order_for_any_block_size(
    spark, tmp_path, block_size
):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('""\n\n\r\t añ\\', k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(300)
    ]
    records += [
        ["x", "a long note\n" * 40, ""],
        ["a", "b", "c"],
        ["\n"] * 3,
        ["NA", "", ""],
    ]
    line_endings = rng.choices(["\n", "\r\n", "\n\n", "\n\r\n"], k=len(records))
    text = "\nA\t b \tC" + "".join(
        ending + as_line(fields) for ending, fields in zip(line_endings, records)
    )

    loaded_df = load_extract(
        with_block_size(spark, block_size), write(tmp_path, text), "\t"
    )
    assert loaded_df.columns == ["record_no", "a", "b", "c"]
    assert sorted(map(tuple, loaded_df.collect())) == [
        (record_no, *(None if field in ("", "NA") else field for field in fields))
        for record_no, fields in enumerate(records, 1)
    ]


def test_row_ids_and_train_test_split_are_independent_of_block_size(spark, tmp_path):
    records = [
        [str(n % 2), f"CX-{n}", "1", "1", "1", "0", "two\nlines"] for n in range(1, 201)
    ]
    lines = map(as_line, [[*OBLIGATIONS.required, "observacion"], *records])
    path = write(tmp_path, "\n".join(lines))
    task = Task(("row_id",), (), "label")

    def read_and_split(block_size):
        df = read_extract(with_block_size(spark, block_size), path, OBLIGATIONS)
        labelled_df = df.withColumn("label", df.identificacion.cast("int"))
        return sorted(
            stratified_split(labelled_df, task).collect(), key=lambda row: row.row_id
        )

    single_block_rows = read_and_split("128m")
    assert [row.row_id for row in single_block_rows] == list(range(1, 201))
    assert all(row.obligacion == f"CX-{row.row_id}" for row in single_block_rows)
    assert read_and_split("1000") == single_block_rows


def test_large_multiline_file_among_small_files_is_split_across_tasks(spark, tmp_path):
    input_dir = tmp_path / "parts"
    header = "identificacion\ttelefono\n"
    input_dir.mkdir()
    write(input_dir, header + '1\t"two\nlines"\n' * 3000, "large.txt")
    for number in range(20):
        write(input_dir, f"{header.upper()}2\t{number}\r\n", f"tiny-{number}.txt")
    session = with_block_size(spark, "4000")
    with recorded(session, tmp_path) as metrics:
        assert read_extract(session, str(input_dir), PHONES).count() == 3020
    assert max(metrics.rows_by_task(str(input_dir))) < 600


def test_accepts_mixed_line_endings_and_pads_short_records(spark, tmp_path):
    text = f'{PAYMENT_HEADER}007|1.500\r\n\r\nÑ|"a|""b"|x\n5" x||"y"\r\n'
    rows = read_extract(
        with_block_size(spark, "16"), write(tmp_path, text), PAYMENTS
    ).collect()
    assert_same_rows(
        rows, [("007", "1.500", None), ("Ñ", 'a|"b', "x"), ('5" x', None, "y")]
    )


@pytest.mark.parametrize(
    ("bad_line", "complaint"),
    [
        ('8|"1|APROBADO', "not properly closed"),
        ('8|"1\n|"APROBADO"', "not properly closed"),
        ('8|"1"5|APROBADO|surplus', "does not end right before"),
        ("8|1|500|APROBADO", "more fields"),
        ('8|"1\r\n"|500|APROBADO', "more fields"),
    ],
)
def test_malformed_record_raises_with_file_and_line_number(
    spark, tmp_path, bad_line, complaint
):
    text = f'{PAYMENT_HEADER}7|"1\n"|APROBADO\n\n{bad_line}\n' + "7|1|APROBADO\n" * 9
    with pytest.raises(ExtractError, match=f"extract.txt, line 5: .*{complaint}"):
        read_extract(with_block_size(spark, "50"), write(tmp_path, text), PAYMENTS)


@pytest.mark.parametrize(
    ("layout", "text", "complaint"),
    [
        (PAYMENTS, "Cuenta|Pagos|Estado\n", r"lacks \['estado_pago'\]"),
        (PAYMENTS, "Cuenta|Pagos|PAGOS |Estado Pago\n", r"repeats \['pagos'\]"),
        (PAYMENTS, 'Cuenta|"Pagos|Estado Pago\n', "cannot be read"),
        (PHONES, "Identificacion\tTelefono\tTelefono 1\n", r"repeats \['telefono'\]"),
        (PHONES, "", "has no header"),
    ],
)
def test_invalid_header_raises(spark, tmp_path, layout, text, complaint):
    with pytest.raises(HeaderError, match=complaint):
        read_extract(spark, write(tmp_path, text), layout)


def test_header_mismatch_between_part_files_raises(spark, tmp_path):
    write(tmp_path, "cuenta|pagos|estado_pago\n1|2|APROBADO\n", "a.txt")
    write(tmp_path, "pagos|cuenta|estado_pago\n2|1|APROBADO\n", "b.txt")
    with pytest.raises(ExtractError, match="line 1: the header differs"):
        read_extract(spark, str(tmp_path), PAYMENTS)
