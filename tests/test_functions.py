"""Edge-case and property-based tests for the column functions. All values are synthetic."""

import csv
import re
import unicodedata
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, split

from duebook.functions import business
from duebook.functions.delimited import header_name, split_fields
from duebook.functions.keys import as_key, embedded_key, first_digit_run
from duebook.functions.numbers import parse_amount, sigmoid
from duebook.functions.phones import (
    is_landline,
    is_mobile,
    extract_phone_digits,
    phone_type,
)
from duebook.functions.text import LATIN_1, MISSING_MARKERS, fold_text, null_if_missing
from duebook.operators.frames import create_small_dataframe
from duebook.operators.obligations import parse_amounts

batch_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def text_batches(alphabet):
    return st.lists(st.text(alphabet, max_size=9), min_size=150, max_size=200)


@pytest.fixture(scope="module")
def check(spark):
    def assert_outputs(column_fn, expected):
        input_df = create_small_dataframe(spark, zip(expected), "text string")
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    return assert_outputs


def test_null_if_missing_requires_exact_marker_match(check):
    unchanged = {text: text for text in (" ", "NA ", "na", "NAN", "0", "N/A,NA")}
    check(null_if_missing, dict.fromkeys([*MISSING_MARKERS, None]) | unchanged)


def test_parse_amount_uses_decimal_comma(check):
    valid_amounts = {
        "$ 1.234.567,89": "1234567.89",
        "-$ 5,5": "-5.5",
        "30.0": "300",
        "1,234.56": "1.23456",
        "\t1,5E+3\n": "1500",
        "0,0000005": "0.000001",
        "-0,0000005": "-0.000001",
        "0,00000049": "0",
        "9" * 18: "9" * 18,
        "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-9999999999": "0",
        "1e0000000002": "100",
    }
    check(parse_amount, {text: Decimal(value) for text, value in valid_amounts.items()})


def test_parse_amount_returns_null_for_invalid_input(check):
    malformed = ["1,2,3", "30d", "$", ",", "inf", "1e", "e5", "--1"]
    with_invalid_chars = ["$\xa05", "\x015", "5\x00", "1\t2"]
    too_large = ["1" + "0" * 18, "9" * 18 + ",9999995", "1e9999999999"]
    check(parse_amount, dict.fromkeys([*malformed, *with_invalid_chars, *too_large]))
    check(parse_amount, dict.fromkeys([*MISSING_MARKERS, None]))


@batch_settings
@given(text_batches("0011559$ .,,-+e\t"))
def test_parse_amount_matches_python_decimal(check, texts):
    def parse_decimal(text):
        try:
            amount = Decimal(re.sub("[$ .]", "", text).replace(",", "."))
            return amount.quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=24))
        except InvalidOperation:
            return None

    check(parse_amount, {text: parse_decimal(text) for text in texts})


def test_numeric_column_is_not_parsed_as_text(spark):
    numeric_df = create_small_dataframe(
        spark, [(30.0,), (float("nan"),)], "days double"
    )
    assert [row.days for row in parse_amounts(numeric_df, ["days"]).collect()] == [
        30,
        None,
    ]


def test_as_key_strips_leading_zeros_only_from_all_digit_keys(check):
    unchanged = {
        text: text for text in ("0", "70", "007 ", "007\n", "0x7", "px07", " 07")
    }
    check(
        as_key,
        {"007": "7", "000": "0", "0" + "9" * 40: "9" * 40, "NULL": None} | unchanged,
    )


def test_extracts_account_key_from_first_digit_run(check):
    check(first_digit_run, {"CX-007-12": "007", "a\n12": "12", "ABC": None, None: None})
    check(embedded_key, {"CX-007-12": "7", "TC 000-5": "0", "100": "100", "ABC": None})


def test_fold_text_normalises_to_lowercase_ascii_words(check):
    expected = {
        "¡CRÉDITO--Vehículo  Nº 2!": "credito vehiculo no 2",
        "Straße ½": "strae 12",
    }
    check(
        fold_text,
        expected | {"---": "", None: None, "Á " * 20_000 + "z": "a " * 20_000 + "z"},
    )


def test_fold_text_matches_nfkd_decomposition_for_latin_1(check):
    def fold_with_nfkd(text):
        ascii_text = "".join(
            c for c in unicodedata.normalize("NFKD", text) if c.isascii()
        )
        return " ".join(re.findall("[a-z0-9]+", ascii_text.lower()))

    check(
        fold_text,
        {f"a{character}b": fold_with_nfkd(f"a{character}b") for character in LATIN_1},
    )


def test_fold_text_accepts_custom_alphabet(check):
    check(fold_text, {"Škoda": "koda"})
    check(lambda text: fold_text(text, LATIN_1 + "Š"), {"Škoda": "skoda"})


def test_product_family_returns_first_match(check):
    families = {
        "Tarjeta de Crédito": "CREDITO",
        "rotativo CX": "CREDITO",
        "TARJETA oro": "TARJETA",
        "Hipotecario": "HIPOTECARIO",
        "Vehículo": "VEHICULO",
        "cupo rotativo": "ROTATIVO",
        "---": "OTRO",
        None: None,
    }
    check(lambda name: business.product_family(fold_text(name)), families)


def test_phone_classification_uses_all_digits(check):
    valid = {"759-999 9999": "CELULAR", "Tel. 1000000": "FIJO", "5999999": "FIJO"}
    invalid = [
        "7600000000",
        "+57 (710) 123-4567",
        "6000000",
        "1000000 ext 2",
        "sin dato",
        None,
    ]
    check(
        lambda raw_phone: phone_type(extract_phone_digits(raw_phone)),
        valid | dict.fromkeys(invalid),
    )
    check(is_mobile, {"7000000000": True, "7000000000\n": False, None: False})
    check(is_landline, {"1000000": True, "0100000": False, None: False})


def test_delinquency_band_upper_bounds_are_exclusive(check):
    bounds = (30, 60, 90, 120, 180, 360, 540)
    below_bound = {f"{bound - 1},9": f"MENOS {bound}" for bound in bounds}
    at_bound = {
        str(bound): f"MENOS {next_bound}"
        for bound, next_bound in zip(bounds, bounds[1:])
    }
    edge_cases = {
        "0": "AL DIA",
        "-5": "MENOS 30",
        "540": "MAS DE 540",
        None: "MAS DE 540",
    }
    check(
        lambda days: business.delinquency_band(parse_amount(days)),
        below_bound | at_bound | edge_cases,
    )


def test_agreement_flag_is_parsed_with_decimal_point(check):
    with_agreement = dict.fromkeys(
        ["1", "01", " 1", "1.0", "+1.", "0.1e1"], "CON_ACUERDO"
    )
    without_agreement = dict.fromkeys(
        ["0", "10", "1,0", "1.0000001", "-1", "1d", "SI", None], "SIN_ACUERDO"
    )
    check(business.agreement_status, with_agreement | without_agreement)


def test_compliance_is_partial_from_70_percent_and_full_above_100_percent(check):
    def compute_level(pair):
        paid, minimum = (parse_amount(split(pair, "/")[index]) for index in (0, 1))
        return business.compliance_level(paid, minimum)

    partially_compliant = dict.fromkeys(
        ["70/100", "100/100", "-80/-100"], "CUMPLE PARCIAL"
    )
    # 5.81 / 8.30 is exactly 0.7, but evaluates to slightly less in floating point.
    non_compliant = dict.fromkeys(
        ["69,99/100", "5/0", "5/", "5/-1", "5,81/8,30"], "NO CUMPLE"
    )
    check(
        compute_level,
        {"100,01/100": "CUMPLE TOTAL"} | partially_compliant | non_compliant,
    )


def test_sigmoid_saturates_at_extreme_scores(check):
    check(
        lambda score: sigmoid(score.cast("double")),
        {"-1e300": 0.0, "0": 0.5, "1e300": 1.0},
    )


def test_split_fields_follows_quoting_rules(check):
    well_formed = {
        "": [""],
        "a||": ["a", "", ""],
        '"a|b"|c': ["a|b", "c"],
        '""|""""': ["", '"'],
        'a""b|\\| "c"': ['a""b', "\\", ' "c"'],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
    }
    malformed = dict.fromkeys(['"a', '"a"b|c', 'a|"b""', '"', '"a" |b'])
    check(lambda line: split_fields(line, "|"), well_formed | malformed)


@batch_settings
@given(text_batches('""\t\ta\\ \x85'))
def test_split_fields_matches_strict_csv_parser(check, lines):
    def parse_csv_line(line):
        try:
            return next(csv.reader([line], delimiter="\t", strict=True)) or [""]
        except csv.Error:
            return None

    check(
        lambda line: split_fields(line, "\t"),
        {line: parse_csv_line(line) for line in lines},
    )


def test_header_names_are_trimmed_and_lowercased(check):
    check(
        header_name,
        {"\xa0 Días  MORA\t": "días__mora", "AÑO\xa0X": "año\xa0x", "NULL": "null"},
    )
