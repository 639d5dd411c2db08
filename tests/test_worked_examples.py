"""Check query results against hand-calculated values for a small, fully synthetic portfolio."""

from datetime import date, datetime
from math import exp, log
from statistics import correlation, fmean

import pytest

from duebook.queries.catalog import all_queries
from tests.books import write_raw_tables
from tests.support import assert_same_rows

JAN = date(2025, 1, 31)
FEB = date(2025, 2, 28)
MAR = date(2025, 3, 31)
CURRENT = "AL DIA"
UNDER_30 = "MENOS 30"
UNDER_60 = "MENOS 60"
WORST = "MAS DE 540"
APRIL = datetime(2025, 4, 1)
MAY = datetime(2025, 5, 1)
FIELDS = (
    "identificacion obligacion saldo_capital_mes pago_minimo dias_mora estado_cliente"
)


def table(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


# Rows 2 and 3 share an account, row 5 duplicates row 4, row 6 has no customer and row 7 no account.
OBLIGATIONS = table(
    f"row_id {FIELDS} producto",
    (1, "01", "CX-1", "1000", "100", "0", "1", "Crédito"),
    (2, "1", "TC-2", "500", "50", "30", "0", "Tarjeta"),
    (3, "2", "TC-002", "500", "200", "30", "0", "Tarjeta"),
    (4, "3", "CX-3", "250", "10", "29", "0", "Crédito"),
    (5, "3", "CX-3", "250", "10", "29", "0", "Crédito"),
    (6, None, "CX-4", "s/d", "40", None, None, None),
    (7, "4", "SIN", "0", "0", "540", "1", "Otro"),
)
PAYMENTS = table(
    "pago_id cuenta pagos estado_pago canal fecha_pago recibido_en",
    (1, "001", "70", "APROBADO", "WEB", datetime(2025, 1, 31, 12), APRIL),
    (2, "2", "30", "APROBADO", "WEB", datetime(2025, 2, 1), APRIL),
    (2, "2", "30", "APROBADO", "WEB", datetime(2025, 2, 1), APRIL),
    (3, "4", "0", "APROBADO", "WEB", datetime(2025, 2, 7), APRIL),
    (4, "9", "25", "APROBADO", None, datetime(2025, 3, 1), APRIL),
    (4, "9", "25", "REVERSADO", None, datetime(2025, 3, 1), MAY),
    (5, "3", "s/d", "APROBADO", "WEB", datetime(2025, 2, 6), APRIL),
    (6, None, "5", "APROBADO", "WEB", datetime(2025, 2, 6), APRIL),
    (7, "1", "99", "aprobado", "WEB", datetime(2025, 2, 6), APRIL),
    (8, "1", "1", "NA", "WEB", datetime(2025, 2, 6), APRIL),
    (9, "REF 3", "8", "APROBADO", "WEB", None, APRIL),
)
PHONES = table(
    "identificacion telefono_1 fuente",
    ("02", "700 000 0002", "A"),
    ("2", "7000000001", "A"),
    ("2", "1000000", "B"),
    ("3", "234-5678", "B"),
    ("3", "234-5678", "B"),
    ("1", "7600000000", "A"),
    ("1", "sin dato", "A"),
    (None, "7000000003", None),
    ("8", "123", None),
    ("8", None, "NA"),
)
# Account 2 is duplicated in January and missing in February; account 9 exits and account 4 enters.
HISTORY = table(
    f"row_id fecha_corte {FIELDS}",
    (1, JAN, "1", "CX-1", "1000", "25", "0", "0"),
    (2, FEB, "1", "CX-1", "900", "25", "0", "0"),
    (3, MAR, "1", "CX-1", "950", "25", "30", "0"),
    (4, JAN, "1", "TC-2", "1", None, "999", "0"),
    (5, JAN, "1", "TC-02", "400", "60", "10", "1"),
    (6, MAR, "1", "TC-2", "500", "25", "10", "0"),
    (7, JAN, "7", "CX-9", "100", "25", "0", "0"),
    (8, FEB, "8", "CX-9", None, "25", "10", "0"),
    (9, FEB, None, "CX-4", "200", "25", "0", "0"),
    (10, MAR, None, "CX-4", "200", "25", "0", "0"),
)

SCORES = {1: 1.199949985, 2: 1.049974985, 3: 1.049944995, 4: 1.054990495, 7: -1.5}
PROBABILITIES = {row_id: 1 / (1 + exp(-score)) for row_id, score in SCORES.items()}


def make_feature_screening_row(feature, paid, unpaid, auc):
    labels = [1] * len(paid) + [0] * len(unpaid)
    return (
        feature,
        len(labels),
        fmean(paid),
        fmean(unpaid),
        correlation(paid + unpaid, labels),
        auc,
    )


EXPECTED = {
    "aging_report": [
        ("CREDITO", CURRENT, 1, 1, 1, 1000.0, 70.0, 0.07),
        ("CREDITO", UNDER_30, 2, 0, 1, 500.0, 0.0, 0.0),
        ("CREDITO", "ALL", 3, 1, 2, 1500.0, 70.0, 70 / 1500),
        ("TARJETA", UNDER_60, 2, 2, 2, 1000.0, 120.0, 0.12),
        ("TARJETA", "ALL", 2, 2, 2, 1000.0, 120.0, 0.12),
        ("OTRO", WORST, 1, 0, 1, 0.0, 0.0, None),
        ("OTRO", "ALL", 1, 0, 1, 0.0, 0.0, None),
        ("SIN DATO", WORST, 1, 1, 0, 0.0, 0.0, None),
        ("SIN DATO", "ALL", 1, 1, 0, 0.0, 0.0, None),
        ("ALL", CURRENT, 1, 1, 1, 1000.0, 70.0, 0.07),
        ("ALL", UNDER_30, 2, 0, 1, 500.0, 0.0, 0.0),
        ("ALL", UNDER_60, 2, 2, 2, 1000.0, 120.0, 0.12),
        ("ALL", WORST, 2, 1, 1, 0.0, 0.0, None),
        ("ALL", "ALL", 7, 4, 4, 2500.0, 190.0, 0.076),
    ],
    "compliance_by_segment": [
        ("MULTIPRODUCTO", "CON_ACUERDO", UNDER_60, 1, 0, 1, 0, 1.0, 30.0),
        ("MULTIPRODUCTO", "SIN_ACUERDO", UNDER_60, 1, 1, 0, 0, 1.0, 0.0),
        ("MULTIPRODUCTO", "SIN_ACUERDO", WORST, 1, 0, 0, 1, 1.0, 40.0),
        ("MONOPRODUCTO", "SIN_ACUERDO", UNDER_60, 1, 0, 0, 1, 1.0, 140.0),
        ("MONOPRODUCTO", "SIN_ACUERDO", UNDER_30, 2, 0, 0, 2, 0.0, 20.0),
        ("MONOPRODUCTO", "CON_ACUERDO", WORST, 1, 0, 0, 1, 0.0, 0.0),
    ],
    "contact_coverage": [
        (UNDER_60, "CELULAR", 1, 500.0, 0.5),
        (UNDER_60, "INVALID_ONLY", 1, 1500.0, 0.5),
        (UNDER_30, "FIJO", 1, 500.0, 1.0),
        (WORST, "NO_RECORD", 1, 0.0, 1.0),
    ],
    "call_list": [
        ("3", 1, 4, "CX-3", PROBABILITIES[4], 20.0, "2345678"),
        ("2", 2, 3, "TC-002", PROBABILITIES[3], 140.0, "7000000001"),
    ],
    "balance_concentration": [
        (1, 1, 1500.0, 1500.0, 0.6),
        (26, 1, 500.0, 500.0, 0.8),
        (51, 1, 500.0, 500.0, 1.0),
        (76, 1, 0.0, 0.0, 1.0),
    ],
    "daily_collections": [
        ("WEB", JAN, 1, 1, 70.0, 70.0, 70.0),
        ("WEB", date(2025, 2, 1), 2, 1, 60.0, 60.0, 130.0),
        ("WEB", date(2025, 2, 6), 1, 1, 5.0, 65.0, 135.0),
        ("WEB", date(2025, 2, 7), 1, 1, 0.0, 65.0, 65.0),
        (None, date(2025, 3, 1), 1, 1, 25.0, 25.0, 25.0),
    ],
    "roll_rate_matrix": [
        (JAN, CURRENT, CURRENT, 1, 1000.0, 0.5),
        (JAN, CURRENT, UNDER_30, 1, 100.0, 0.5),
        (JAN, UNDER_30, "EXIT", 1, 400.0, 1.0),
        (FEB, CURRENT, CURRENT, 1, 200.0, 0.5),
        (FEB, CURRENT, UNDER_60, 1, 900.0, 0.5),
        (FEB, UNDER_30, "EXIT", 1, 0.0, 1.0),
    ],
    "balance_bridge": [
        (FEB, 1500.0, 1, 200.0, 1, 400.0, 0.0, 200.0, 1100.0),
        (MAR, 1100.0, 1, 500.0, 1, 0.0, 50.0, 0.0, 1650.0),
    ],
    "delinquency_spells": [
        ("1", JAN, MAR, CURRENT, 2, "CHANGED"),
        ("1", MAR, None, UNDER_60, 1, "OPEN"),
        ("2", JAN, FEB, UNDER_30, 1, "ABSENT"),
        ("2", MAR, None, UNDER_30, 1, "OPEN"),
        ("4", FEB, None, CURRENT, 2, "OPEN"),
        ("9", JAN, FEB, CURRENT, 1, "CHANGED"),
        ("9", FEB, MAR, UNDER_30, 1, "ABSENT"),
    ],
    "collections_by_band_as_of": [
        (date(2025, 1, 1), "UNKNOWN", 1, 70.0, 1),
        (date(2025, 2, 1), "UNKNOWN", 2, 5.0, 1),
        (date(2025, 2, 1), UNDER_30, 2, 60.0, 1),
        (date(2025, 3, 1), UNDER_30, 1, 25.0, 1),
    ],
    "vintage_recovery": [
        (JAN, 0, 3, 1500.0, 70.0, 1, 70 / 1500),
        (JAN, 1, 3, 1500.0, 60.0, 1, 130 / 1500),
        (JAN, 2, 3, 1500.0, 25.0, 1, 155 / 1500),
        (FEB, 0, 1, 200.0, 0.0, 1, 0.0),
    ],
    "agreement_outcomes": [
        (JAN, "CON_ACUERDO", 1, 1, 1, 1.0),
        (JAN, "SIN_ACUERDO", 2, 0, 0, 0.0),
        (FEB, "SIN_ACUERDO", 3, 1, 1, 1 / 3),
        (MAR, "SIN_ACUERDO", 3, 0, 0, 0.0),
    ],
    "payment_status_counts": [
        ("APROBADO", 8),
        ("aprobado", 1),
        ("REVERSADO", 1),
        (None, 1),
    ],
    "join_key_audit": [
        ("payments", "BOTH", 4, 6, 5),
        ("payments", "OBLIGATIONS_ONLY", 0, 0, 0),
        ("payments", "SOURCE_ONLY", 2, 0, 2),
        ("payments", "NULL_KEY", 0, 1, 1),
        ("phones", "BOTH", 2, 3, 5),
        ("phones", "OBLIGATIONS_ONLY", 2, 3, 0),
        ("phones", "SOURCE_ONLY", 0, 0, 0),
        ("phones", "NULL_KEY", 0, 1, 1),
    ],
    "payment_reconciliation": [
        ("NOT_APPROVED", 3, 125.0, 0.0),
        ("NO_AMOUNT", 1, 0.0, 0.0),
        ("NO_ACCOUNT", 1, 5.0, 0.0),
        ("ORPHAN", 2, 33.0, 0.0),
        ("MATCHED_ONCE", 2, 70.0, 70.0),
        ("MATCHED_MANY", 2, 60.0, 120.0),
    ],
    "orphan_payments": [("9", 25.0, 1, FEB, "8"), ("REF 3", 8.0, 1, None, None)],
    "orphan_match_suggestions": [
        *(("9", candidate, "ONE_DIGIT", 25.0, 4) for candidate in "1234"),
        ("REF 3", "3", "EMBEDDED", 8.0, 1),
    ],
    "account_key_collisions": [
        ("2", 2, 2, 2, "SEVERAL_CUSTOMERS", 1000.0, 60.0),
        ("3", 2, 1, 1, "REPEATED", 500.0, 0.0),
    ],
    "repeated_obligation_lines": [(4, "3", "CX-3", 2, 250.0)],
    "settled_payment_totals": [
        ("1", 70.0, 1, 70.0, 1, 0.0),
        ("2", 60.0, 2, 30.0, 1, 30.0),
        ("3", 0.0, 0, 0.0, 0, 0.0),
        ("4", 0.0, 1, 0.0, 1, 0.0),
        ("9", 25.0, 1, 0.0, 0, 25.0),
        ("REF 3", 8.0, 1, 8.0, 1, 0.0),
    ],
    "raw_field_profile": [
        ("obligations", "identificacion", 7, 1, 5, 2, 0),
        ("obligations", "obligacion", 7, 0, 6, 6, 1),
        ("obligations", "saldo_capital_mes", 7, 0, 5, 4, 1),
        ("obligations", "pago_minimo", 7, 0, 6, 3, 0),
        ("obligations", "dias_mora", 7, 1, 4, 3, 0),
        ("obligations", "estado_cliente", 7, 1, 2, 1, 0),
        ("payments", "cuenta", 11, 1, 7, 5, 0),
        ("payments", "pagos", 11, 0, 9, 3, 1),
        ("payments", "estado_pago", 11, 1, 3, 9, 0),
        ("phones", "identificacion", 10, 1, 5, 2, 0),
        ("phones", "telefono_1", 10, 1, 8, 12, 3),
    ],
    "phone_quality_by_source": [
        ("A", "CELULAR", 2, 1, 0.5),
        ("A", "BAD_PREFIX", 1, 1, 0.25),
        ("A", "NO_DIGITS", 1, 1, 0.25),
        ("B", "FIJO", 3, 2, 1.0),
        (None, "CELULAR", 1, 0, 1 / 3),
        (None, "BAD_LENGTH", 1, 1, 1 / 3),
        (None, "MISSING", 1, 1, 1 / 3),
    ],
    "label_distribution": [(0, 3, 3 / 7, 3), (1, 4, 4 / 7, 3)],
    "customer_payment_label": [
        (1, "1", 1, 1),
        (2, "1", 1, 1),
        (3, "2", 1, 1),
        (4, "3", 0, 0),
        (5, "3", 0, 0),
        (6, None, 1, 0),
        (7, "4", 0, 0),
    ],
    "feature_drift": [
        *(
            (JAN, name, 3, 0, 0.0)
            for name in ("saldo_capital_mes", "pago_minimo", "dias_mora")
        ),
        (FEB, "saldo_capital_mes", 3, 1, log(9) / 8.5),
        (FEB, "pago_minimo", 3, 0, log(4.2) / 8.5),
        (FEB, "dias_mora", 3, 0, 0.0),
        (MAR, "saldo_capital_mes", 3, 0, log(5) / 8.5),
        (MAR, "pago_minimo", 3, 0, log(4.2) / 8.5),
        (MAR, "dias_mora", 3, 0, log(5) / 8.5),
    ],
    "feature_leakage_screen": [
        make_feature_screening_row(
            "saldo_capital_mes", [1000, 500, 500], [250, 250, 0], 1.0
        ),
        make_feature_screening_row("pago_minimo", [100, 50, 200, 40], [10, 10, 0], 1.0),
        make_feature_screening_row("dias_mora", [0, 30, 30], [29, 29, 540], 4 / 9),
        make_feature_screening_row(
            "saldo_total_cliente", [1500, 1500, 500], [500, 500, 0], 8 / 9
        ),
        make_feature_screening_row(
            "total_pagos", [70, 60, 60, 0], [0, 0, 0], 10.5 / 12
        ),
        make_feature_screening_row("num_pagos", [1, 2, 2, 1], [0, 0, 0], 1.0),
    ],
    "gains_by_decile": [
        (1, 1, 1, 1.0, PROBABILITIES[1], 2.0, 1 / 3),
        (2, 1, 0, 0.0, PROBABILITIES[4], 0.0, 1 / 3),
        (4, 1, 0, 0.0, PROBABILITIES[4], 0.0, 1 / 3),
        (6, 1, 1, 1.0, PROBABILITIES[2], 2.0, 2 / 3),
        (7, 1, 1, 1.0, PROBABILITIES[3], 2.0, 1.0),
        (9, 1, 0, 0.0, PROBABILITIES[7], 0.0, 1.0),
    ],
    # Paid rows 3 and 2 score below unpaid rows 4 and 5, so calibration pools all four.
    "calibrate_scores": [
        (7, 0, SCORES[7], 0.0),
        (3, 1, SCORES[3], 0.5),
        (2, 1, SCORES[2], 0.5),
        (4, 0, SCORES[4], 0.5),
        (5, 0, SCORES[4], 0.5),
        (1, 1, SCORES[1], 1.0),
        (6, 1, None, None),
    ],
    "table_shape": [(7, 18 + 2 + 2)],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_raw_tables(
        tmp_path_factory.mktemp("worked"),
        obligations=OBLIGATIONS,
        payments=PAYMENTS,
        phones=PHONES,
        obligation_history=HISTORY,
    )
    return lambda name: all_queries()[name](spark, data_dir).collect()


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_same_rows(run(name), EXPECTED[name])


def test_delinquency_projection_applies_pooled_roll_rates_monthly(run):
    rows = run("delinquency_projection")
    months = [
        {band: value for month, band, value in rows if month == n and value}
        for n in (0, 2)
    ]
    assert len(rows) == 130
    assert months[0] == {CURRENT: 1, UNDER_30: 1, UNDER_60: 1}
    assert months[1] == {CURRENT: 0.25, UNDER_30: 0.125, UNDER_60: 1.375, "EXIT": 1.25}


def test_previews_preserve_file_order_and_aggregate_full_tables(run):
    rows = sorted(run("preview_rows"))
    paid = [
        ("paid", position, row_id) for position, row_id in enumerate([1, 2, 3, 6], 1)
    ]
    assert [row[:3] for row in rows] == [
        *paid,
        *(("portfolio", n, n) for n in range(1, 6)),
    ]
    assert (rows[2].celulares, rows[2].total_pagos) == ("7000000001,7000000002", 60)
