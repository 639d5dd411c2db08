"""End-to-end ETL tests. All customers, numbers and notes are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from duebook.layouts import OBLIGATIONS, PAYMENTS, PHONES
from duebook.operators.phones import (
    clean_phones,
    build_contact_lists,
    collapse_slots_to_lists,
    compute_slot_names,
)
from duebook.operators.portfolio import enrich_portfolio
from duebook.plans.etl import (
    ExportValidationError,
    reports_path,
    run_etl,
    read_and_verify_exports,
)
from duebook.reporting import read_result
from duebook.sources.exports import (
    SEPARATORS,
    export_path,
    read_export,
    read_portfolio,
    write_contacts,
    write_exports,
)
from duebook.storage import checkpoint
from tests.books import make_raw_df
from tests.support import assert_same_rows

OBLIGATION_LINES = """\
Identificacion;Obligacion; Saldo Capital Mes ;Pago Minimo;DIAS MORA;Estado Cliente;Cod. Oficina
101;CX-1001;$ 1.000.000,50;$ 100.000;0;1;007
101;TC 1002-7;$ 500.000;$ 50.000;30;0;N/A
102;HIP1003;$ 2.000.000;$ 200.000;540;1
103;VEH-1004;$ 300.000;$ 0;29;2
104;SIN NÚMERO;s/d;$ 10.000;s/d;
105;ROT-1006;$ 80.000;$ 8.000;-5;0
105;ROT-1006;$ 80.000;;179;0
"""
PAYMENT_LINES = """\
Cuenta;Pagos;Estado Pago
1001;$ 60.000;APROBADO
1001;$ 40.000;APROBADO
1001;$ 999.000;RECHAZADO
1002;$ 50.000,01;APROBADO
1003;$ 140.000;APROBADO
1003;$ 70.000;aprobado
1004;$ 5.000;APROBADO
1006;s/d;APROBADO
9999;$ 1.000;APROBADO
"""
PHONE_LINES = """\
Identificacion;Telefono 1
101;750-111-2222
101;(700) 123 4567
101;234 5678
102;5123456
102;5123456
103;7601234567
103;6123456
104;sin dato
105;
"""
EXPECTED_EXPORT = [
    "row_id;identificacion;obligacion;saldo_capital_mes;pago_minimo;dias_mora;estado_cliente;"
    "cod._oficina;obligacion_num;total_pagos;num_pagos;celular_1;celular_2;fijo_1;fijo_2;"
    "tipo_cliente;estado_origen;saldo_total_cliente;rango_dias_mora;rango_mora_cliente;"
    "cumple_pago_minimo",
    "1;101;CX-1001;1000000.5;100000;0;1;007;1001;100000;2;7001234567;7501112222;2345678;;"
    "MULTIPRODUCTO;CON_ACUERDO;1500000.5;AL DIA;MENOS 60;CUMPLE PARCIAL",
    "2;101;TC 1002-7;500000;50000;30;0;;1002;50000.01;1;7001234567;7501112222;2345678;;"
    "MULTIPRODUCTO;SIN_ACUERDO;1500000.5;MENOS 60;MENOS 60;CUMPLE TOTAL",
    "3;102;HIP1003;2000000;200000;540;1;;1003;140000;1;;;5123456;5123456;"
    "MONOPRODUCTO;CON_ACUERDO;2000000;MAS DE 540;MAS DE 540;CUMPLE PARCIAL",
    "4;103;VEH-1004;300000;0;29;2;;1004;5000;1;;;;;"
    "MONOPRODUCTO;SIN_ACUERDO;300000;MENOS 30;MENOS 30;NO CUMPLE",
    "5;104;SIN NÚMERO;;10000;;;;;0;0;;;;;"
    "MONOPRODUCTO;SIN_ACUERDO;0;MAS DE 540;MAS DE 540;NO CUMPLE",
    "6;105;ROT-1006;80000;8000;-5;0;;1006;0;0;;;;;"
    "MONOPRODUCTO;SIN_ACUERDO;160000;MENOS 30;MENOS 180;NO CUMPLE",
    "7;105;ROT-1006;80000;;179;0;;1006;0;0;;;;;"
    "MONOPRODUCTO;SIN_ACUERDO;160000;MENOS 180;MENOS 180;NO CUMPLE",
]


def write_lines(directory, layout, lines, line_end="\n"):
    path = directory / layout.file_name
    path.write_text(
        lines.replace(";", layout.separator), encoding="latin-1", newline=line_end
    )
    return str(path)


def read_exported_records(output_dir, export_format):
    """Read an export's header and rows with the csv module, as a non-Spark consumer would."""
    headers, rows = set(), []
    for part_path in Path(export_path(str(output_dir), export_format)).glob("[!._]*"):
        with part_path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(
                file, delimiter=SEPARATORS[export_format], strict=True
            )
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), rows


def test_etl_writes_exports_and_reports_from_extracts(spark, tmp_path):
    write_lines(tmp_path, OBLIGATIONS, OBLIGATION_LINES)
    write_lines(tmp_path, PAYMENTS, PAYMENT_LINES, line_end="\r\n")
    write_lines(tmp_path, PHONES, PHONE_LINES)
    stale_file = Path(export_path(str(tmp_path / "out"), "pipe"), "last-month.csv")
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("row_id\n99\n")

    run_etl(spark, str(tmp_path), str(tmp_path / "out"))

    for export_format in SEPARATORS:
        header, rows = read_exported_records(tmp_path / "out", export_format)
        assert [
            ";".join(fields) for fields in [header, *sorted(rows)]
        ] == EXPECTED_EXPORT

    def read_report(name):
        return sorted(
            read_result(spark, reports_path(str(tmp_path / "out")), name).collect()
        )

    assert read_report("payment_matches") == [(7, 4)]
    assert read_report("first_paid_obligations")[0] == (1, "101", "CX-1001", 2, 100_000)
    assert [row.row_id for row in read_report("first_paid_obligations")] == [1, 2, 3, 4]
    assert [row.row_id for row in read_report("first_business_columns")] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_unnamed_column_passes_through(spark, tmp_path):
    write_lines(tmp_path, OBLIGATIONS, OBLIGATION_LINES.replace("Cod. Oficina", ""))
    write_lines(tmp_path, PAYMENTS, PAYMENT_LINES.replace("\n", ";\n"))
    write_lines(tmp_path, PHONES, PHONE_LINES)
    run_etl(spark, str(tmp_path), str(tmp_path / "out"))
    first_row = read_portfolio(spark, str(tmp_path / "out")).orderBy("row_id").first()
    assert first_row[7:11] == ("007", "1001", 100_000, 2)


@pytest.mark.parametrize("name", ["cuenta", "num_pagos", "celular_1"])
def test_obligation_column_name_collision_raises(spark, name):
    obligations_df, payments_df, phones_df = (
        make_raw_df(spark, name, []) for name in ("obligations", "payments", "phones")
    )
    with pytest.raises(ValueError, match=name):
        enrich_portfolio(
            obligations_df.withColumnRenamed("producto", name), payments_df, phones_df
        )


def test_exports_round_trip_special_characters(spark, tmp_path):
    rng = random.Random(3)
    special_chars = '""\\\n\r\0 \t|,#\'é\x85\x1a'
    notes = [
        "".join(rng.choices(special_chars, k=rng.randint(1, 6))) for _ in range(3000)
    ]
    notes.append(special_chars * 3000)
    obligations = [{"row_id": n, "observacion": note} for n, note in enumerate(notes)]
    portfolio_df = checkpoint(
        enrich_portfolio(
            make_raw_df(spark, "obligations", obligations),
            make_raw_df(spark, "payments", []),
            make_raw_df(spark, "phones", []),
        )
    )
    write_exports(portfolio_df, {"celulares": [], "fijos": []}, str(tmp_path))

    for export_format in SEPARATORS:
        restored_df = read_portfolio(spark, str(tmp_path), export_format)
        assert_same_rows(
            restored_df.select(portfolio_df.columns).collect(), portfolio_df.collect()
        )
        header, rows = read_exported_records(tmp_path, export_format)
        assert sorted(row[header.index("observacion")] for row in rows) == sorted(notes)
    with pytest.raises(ExportValidationError, match="3001 rows for 3002 obligations"):
        read_and_verify_exports(spark, str(tmp_path), len(notes) + 1)


def test_contact_table_has_one_column_per_phone_number(spread_spark, tmp_path):
    mobiles = [f"70000000{n:02}" for n in (*range(10), 9)]
    rows = [
        {"identificacion": "01", "telefono_1": number} for number in reversed(mobiles)
    ]
    rows += [
        {"identificacion": "2", "telefono_1": "1234567"},
        {"telefono_1": "1234567"},
    ]
    phones_df = clean_phones(make_raw_df(spread_spark, "phones", rows))
    contacts_df = checkpoint(build_contact_lists(phones_df))
    write_contacts(
        contacts_df, compute_slot_names(phones_df), str(tmp_path / "contacts")
    )
    wide_df = read_export(spread_spark, str(tmp_path / "contacts"), "comma")

    mobile_cols = [f"celular_{n}" for n in range(1, 12)]
    assert wide_df.columns == ["identificacion", *sorted(mobile_cols), "fijo_1"]
    assert_same_rows(wide_df.select(mobile_cols).collect(), [mobiles, [None] * 11])
    expected_lists = [("1", ",".join(mobiles), None), ("2", None, "1234567")]
    assert_same_rows(collapse_slots_to_lists(wide_df).collect(), expected_lists)


def test_contact_export_preserves_thousands_of_numbers_per_customer(spark, tmp_path):
    mobiles = sorted(
        str(7_000_000_000 + n * 7919**2 % 600_000_000) for n in range(17_000)
    )
    rows = [
        {"identificacion": "1", "telefono_1": number} for number in reversed(mobiles)
    ]
    rows += [{"identificacion": "2", "telefono_1": number} for number in mobiles[:12]]
    phones_df = clean_phones(make_raw_df(spark, "phones", rows))
    path = export_path(str(tmp_path), "comma")
    write_contacts(
        checkpoint(build_contact_lists(phones_df)), compute_slot_names(phones_df), path
    )

    header, records = read_exported_records(tmp_path, "comma")
    for record, numbers in zip(sorted(records), (mobiles, mobiles[:12]), strict=True):
        non_empty_fields = {
            name: value
            for name, value in zip(header[1:], record[1:], strict=True)
            if value
        }
        assert non_empty_fields == {
            f"celular_{slot}": number for slot, number in enumerate(numbers, 1)
        }
