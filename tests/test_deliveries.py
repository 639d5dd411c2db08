"""Tests for ingesting branch deliveries. All files, including the malformed ones, are synthetic."""

import pytest

from duebook.layouts import LAYOUTS
from duebook.plans.deliveries import run_deliveries
from duebook.sources.deliveries import (
    parse_and_validate_lines,
    get_valid_records,
    read_delivered_files,
    get_rejected_lines,
    validate_headers,
)
from duebook.sources.exports import read_portfolio
from duebook.sources.tables import read_table
from duebook.storage import find_latest_run_folder
from tests.support import assert_same_rows

FILES = {
    "1/EVOLUCION.txt": (
        "Obligacion\tIDENTIFICACION\tSaldo Capital Mes\tPago Minimo\t"
        "Dias Mora\tEstado Cliente\tZona\n"
        "CX-05\t09\t$ 1.500,5\t100\t0\t1\tsur\n"
        "\n"
        "TC 6\t9\n"
        "TC 7\t9\t1\t1\t1\t1\tsur\t\n"
        '"TC 8"ñ\t9\n'
    ),
    "1/PAGOS.txt": "cuenta|pagos|Pagos |estado_pago\n5|1|1|APROBADO\n",
    "1/TELEFONOS.txt": "Identificación\tTelefono\n",
    "2/PAGOS.txt": '" ESTADO PAGO "|"Pagos"|Cuenta\r\n"APROBADO"|"$ 70"|005\r\n',
    "2/TELEFONOS.txt": "Telefono 1\tIdentificacion\n234 5678\t9",
    "2/notes.txt": "hello\nthere\n",
}


@pytest.fixture(scope="module")
def lines(spread_spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("deliveries")
    for name, text in FILES.items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_bytes(text.encode("latin-1"))
    session = spread_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    return read_delivered_files(session, str(input_dir))


def test_validate_headers_returns_status_per_file(lines):
    statuses = validate_headers(lines).drop("column_names").collect()
    expected = [
        (1, "obligations", None, "OK", 4),
        (1, "payments", None, "DUPLICATE_COLUMN", 1),
        (1, "phones", "identificacion", "MISSING_COLUMN", 0),
        (2, "payments", None, "OK", 1),
        (2, "phones", None, "OK", 1),
        (2, "notes.txt", None, "UNREADABLE", 1),
    ]
    assert_same_rows(statuses, expected)


def test_combines_valid_lines_and_quarantines_invalid_lines_as_raw_bytes(
    spark, lines, tmp_path
):
    run_deliveries(lines, str(tmp_path))

    columns = [
        "obligacion",
        "total_pagos",
        "saldo_total_cliente",
        "fijos",
        "cumple_pago_minimo",
    ]
    exported_df = (
        read_portfolio(spark, str(tmp_path), "comma").orderBy("row_id").select(columns)
    )
    assert exported_df.collect() == [
        ("CX-05", 70, 1500.5, "2345678", "CUMPLE PARCIAL"),
        ("TC 6", 0, 1500.5, "2345678", "NO CUMPLE"),
    ]
    quarantine_df = spark.read.parquet(
        find_latest_run_folder(spark, str(tmp_path / "quarantine"))
    )
    assert quarantine_df.orderBy("line_id").select("reason", "raw_line").collect() == [
        ("TOO_MANY_FIELDS", b"TC 7\t9\t1\t1\t1\t1\tsur\t"),
        ("BAD_QUOTING", b'"TC 8"\xf1\t9'),
        ("BAD_HEADER", b"5|1|1|APROBADO"),
        ("BAD_HEADER", b"there"),
    ]


@pytest.mark.parametrize("max_broadcast_files", [0, 1000])
def test_every_data_line_is_either_loaded_or_rejected(
    spread_spark, odd_dir, max_broadcast_files
):
    raw_df = read_table(spread_spark, odd_dir, "extract_lines")
    parsed_df = parse_and_validate_lines(raw_df, max_broadcast_files)
    output_dfs = [
        get_rejected_lines(parsed_df),
        *(get_valid_records(parsed_df, layout) for layout in LAYOUTS),
    ]
    line_ids = [[row.line_id for row in df.collect()] for df in output_dfs]

    raw_pdf = raw_df.toPandas()
    header_line_ids = raw_pdf.groupby(["delivery_id", "file_kind"]).line_id.min()
    data_lines_pdf = raw_pdf[
        ~raw_pdf.line_id.isin(header_line_ids) & (raw_pdf.raw_line.map(len) > 0)
    ]
    assert all(line_ids)
    assert sorted(sum(line_ids, [])) == sorted(data_lines_pdf.line_id)
