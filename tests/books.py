"""Builders for small loan book test datasets. All customers, numbers and notes are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duebook.layouts import LAYOUTS, FileLayout
from duebook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_MISSING_VALUES = [None, "", "NA", "nan", "#N/A N/A", "1.#IND", "-1.#QNAN"]
_AMOUNTS = [
    *(
        "$ 1.000",
        "700",
        "699,999999",
        "$1.000,0000005",
        "5,81",
        "8,30",
        "0",
        "-$ 300",
        "1e3",
    ),
    *(
        "2,5E+2",
        "\t30\n",
        ",5",
        "5,",
        "1,234.56",
        "+40",
        "99.999.999.999,123456",
        "$ 20.000.000",
    ),
    *("s/d", "1,2,3", "30d", "inf", "$", "$\xa05", "1e18"),
]
_DAYS_PAST_DUE = [
    "0",
    "0,0",
    "1",
    "29,5",
    "30",
    "60",
    "-5",
    "119",
    "179",
    "240",
    "539",
    "540",
    "30.0",
    "x",
]
_FLAGS = [
    "1",
    "0",
    "2",
    "01",
    " 1",
    "1.0",
    "1,0",
    "+1",
    "10e-1",
    "1.0000001",
    "SI",
    "1d",
]
_PRODUCTS = [
    "Tarjeta de Crédito",
    "TARJETA oro",
    "hipo\xadtecario",
    "VEHÍCULO",
    "rotativo",
    "---",
]
_NOTES = [
    ' dice "ya", pagó|½\t\\',
    "línea 1\nlínea 2\r\nfin\r",
    '"',
    "  ",
    "Straße ¨x µ Nº2",
    "#1",
]
_STATUSES = [
    *["APROBADO"] * 6,
    "RECHAZADO",
    "RECHAZADO",
    "PENDIENTE",
    "REVERSADO",
    "APROBADO ",
]
_INVALID_PHONES = [
    "7601234567",
    "6123456",
    "+57 700 111 0001",
    "sin dato",
    "123",
    "12\n34|5",
]
# Two cutoff dates fall in the same month, and 9 March is a DST transition in some time zones.
CUTOFF_DATES = [
    date(2025, month, day)
    for month, day in [(1, 31), (2, 28), (3, 9), (3, 31), (5, 31)]
]


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the raw table's schema, filling missing fields with null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_raw_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_extract(path: Path, layout: FileLayout, rows: Sequence[dict]) -> None:
    """Write rows of a raw table as a Latin-1 extract."""
    table = make_arrow_table(layout.kind, rows)
    with path.open("w", encoding="latin-1", newline="") as file:
        writer = csv.writer(file, delimiter=layout.separator, lineterminator="\n")
        writer.writerows(
            [table.column_names, *(row.values() for row in table.to_pylist())]
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with edge cases, ties, duplicates and a hot key in a third of the rows."""
    generator = _EdgeCaseRowGenerator(seed)
    payments = [generator.payment() for _ in range(900)]
    phones = [generator.phone() for _ in range(150)]
    obligations = [generator.obligation() for _ in range(200)]
    obligations[-15:] = obligations[:10] + obligations[:5]
    return {
        "obligations": [
            {"row_id": 300 - 3 * i, **row} for i, row in enumerate(obligations)
        ],
        "obligation_history": [
            {
                "row_id": i,
                "fecha_corte": generator.choice(CUTOFF_DATES),
                **generator.obligation(),
            }
            for i in range(700)
        ],
        "payments": payments + payments[:40],
        "phones": phones + phones[:10],
        "extract_lines": generator.deliveries(),
    }


class _EdgeCaseRowGenerator(random.Random):
    def or_missing(self, value: str) -> str | None:
        return self.choice(_MISSING_VALUES) if self.random() < 0.06 else value

    def one_of(self, values: Sequence[str]) -> str | None:
        return self.or_missing(self.choice(values))

    def key(self, upper_bound: int, *formats: str) -> str | None:
        number = 7 if self.random() < 1 / 3 else self.randrange(upper_bound)
        return self.or_missing(
            self.choice(["{}", "{}", "{}", "00{}", *formats]).format(number)
        )

    def moment(self) -> datetime:
        day = self.choice(CUTOFF_DATES) + timedelta(
            days=self.choice([-90, -89, -30, -29, -6, 0, 0, 1])
        )
        offset = timedelta(
            minutes=30 * self.randrange(7), microseconds=self.choice([-1, 0, 0, 1])
        )
        return datetime(day.year, day.month, day.day) + offset

    def obligation(self) -> dict:
        return {
            "identificacion": self.key(60, "{} ", "PX{}"),
            "obligacion": self.key(150, "CX-0{}-01", "TC {}", "SIN NÚMERO"),
            "saldo_capital_mes": self.one_of(_AMOUNTS),
            "pago_minimo": self.one_of(_AMOUNTS),
            "dias_mora": self.one_of(_DAYS_PAST_DUE),
            "estado_cliente": self.one_of(_FLAGS),
            "producto": self.one_of(_PRODUCTS),
            "observacion": self.one_of(_NOTES),
        }

    def payment(self) -> dict:
        paid_at = self.moment()
        delay = timedelta(hours=self.choice([-30, 0, 0, 0, 24, 25, 900]))
        return {
            "pago_id": 7 if self.random() < 1 / 3 else self.randrange(250),
            "cuenta": self.key(300, "REF {}", " {}", "0{}\n"),
            "pagos": self.one_of(_AMOUNTS),
            "estado_pago": self.one_of(_STATUSES),
            "canal": self.one_of(["DÉBITO", "PORTAL", "portal"]),
            "fecha_pago": None if self.random() < 0.05 else paid_at,
            "recibido_en": self.choice(
                [paid_at + delay, paid_at + delay, datetime(2025, 8, 1)]
            ),
        }

    def phone(self) -> dict:
        suffix = self.randrange(40)
        valid_phones = [
            f"(700) 111 00{suffix:02}",
            f"70011100{suffix:02}",
            f"Tel. 234-56{suffix:02}",
        ]
        return {
            "identificacion": self.key(80, "PX{}"),
            "telefono_1": self.one_of([*valid_phones * 5, *_INVALID_PHONES]),
            "fuente": self.one_of(["SOLICITUD", "GESTIÓN"]),
            "recibido_en": self.moment(),
        }

    def deliveries(self) -> list[dict]:
        factories = {
            "obligations": self.obligation,
            "payments": self.payment,
            "phones": self.phone,
        }
        lines = [(99, "notes", "a\tb"), (99, "notes", "1\t2")]
        lines += [(99, "phones", ""), (99, "phones", "1")]
        for delivery_id in range(12):
            for layout in LAYOUTS:
                columns = [
                    "telefono_1" if name == "telefono" else name
                    for name in layout.columns
                ]
                columns = self.choice(
                    [columns] * 4 + [columns[:-1], columns[1:], [*columns, columns[0]]]
                )
                columns = self.sample([*columns, "AÑO"], len(columns) + 1)
                header = [
                    self.choice([c, f"\xa0{c.upper()} ", c.replace("_", " ")])
                    for c in columns
                ]
                records = [
                    factories[layout.kind]() for _ in range(self.choice([0, 8, 30]))
                ]
                for fields in [
                    header,
                    *([record.get(c) for c in columns] for record in records),
                ]:
                    lines.append(
                        (delivery_id, layout.kind, self.line(fields, layout.separator))
                    )
        return [
            {
                "line_id": i,
                "delivery_id": delivery_id,
                "file_kind": kind,
                "raw_line": text.encode("latin-1"),
            }
            for i, (delivery_id, kind, text) in enumerate(lines)
        ]

    def line(self, fields: Sequence[str | None], separator: str) -> str:
        values = [
            (field or "").replace("\n", " ").replace("\r", " ") for field in fields
        ]
        if self.random() < 0.5:
            values = ['"' + value.replace('"', '""') + '"' for value in values]
        line = separator.join(values)
        malformed_lines = [
            "",
            line + separator,
            '"' + line,
            line.rpartition(separator)[0],
        ]
        return self.choice(malformed_lines) if self.random() < 0.12 else line
