"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import charnet, corpus, queries
from duebook.llm.secret_candidates import RULE_KINDS, find_candidates
from duebook.llm.secret_examples import generate_synthetic_examples
from duebook.llm.secret_scan import (
    FINDING_SCHEMA,
    SecretTrainingConfig,
    fit_secret_model,
    redact_secrets,
    scan_secrets,
)
from duebook.operators.frames import create_small_dataframe
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    add_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0123456789abcdef" * 2
BARE_KEY = "Zq8LmV3xR7tKp2Wn9YbC4dHs6JfG1aEu"


def find_rule_spans(text, whole_matches=False):
    rules = [
        (f"(?ai){ASSIGNMENT_PATTERN}", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(0 if whole_matches else group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(RULE_KINDS[rule_index], start, end) for start, rule_index, end in spans]


@pytest.fixture(scope="module")
def model(spark):
    return corpus.train_secret_model(make_documents_df(spark, []))


def test_reports_every_rule_match(spark, model):
    rng = Random(2)
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        ": ",
        *"=' 😀",
        "AKIA",
        "X7" * 8,
        HEX[:12],
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token:abcdefg",
        "é " * 400_000 + f"secret={HEX}",
        HEX * 5_000,
    ]
    scanned_df = scan_secrets(
        add_conflicting_columns(make_documents_df(spark, texts), "secrets"), model
    )
    for text, secrets in zip(
        texts, collect_by_doc_id(scanned_df, "secrets"), strict=True
    ):
        assert [
            span[:3] for span in secrets if span.kind in RULE_KINDS
        ] == find_rule_spans(text)
        assert all(0 <= span.probability <= 1 for span in secrets)


def test_model_detects_additional_secrets_without_false_positives(spark, model):
    expected_by_text = {
        f"Paste {BARE_KEY} into the form.": "Paste [SECRET] into the form.",
        'password = "k9!Vq#7zL2&m" here': 'password = "[SECRET]" here',
        f'é token = "{HEX}" and {HEX}.': 'é token = "[SECRET]" and [SECRET].',
    }
    benign_texts = [
        None,
        "",
        "Order 123e4567-e89b-12d3-a456-426614174000 was paid with 4000123412341234.",
        "Write to somebodyspecial.42@mail3.example.com or call +1 (555) 555-0100.",
        'password = "********"',
        "Call getElementsByTagName on the document.",
    ]
    docs_df = make_documents_df(spark, [*expected_by_text, *benign_texts])
    assert collect_by_doc_id(redact_secrets(docs_df, model), "text") == [
        *expected_by_text.values(),
        *benign_texts,
    ]
    assert redact_secrets(docs_df.union(docs_df), model).count() == 2 * docs_df.count()
    assert scan_secrets(docs_df.limit(0), model).collect() == []


def test_redacts_credentials_in_urls_code_and_key_files(spark, model):
    password = "r7Kq2ZxW9mTb"
    key_body = f"{BARE_KEY * 2}\n{BARE_KEY[::-1]}+/{BARE_KEY}\nQw=="
    secrets_by_template = {
        "postgres://app.user:*@db.example.com/books": password,
        "redis://:*@cache:6379": password,
        "mysql --password * -h db": password,
        "<password>*</password>": password,
        'password := "*"': password,
        'environ["DB_PASSWORD"] = "*"': password,
        "-----BEGIN EC PRIVATE KEY-----\n*\n-----END EC PRIVATE KEY-----": key_body,
    }
    benign_texts = [
        "    raise NotImplementedError(DeprecationWarning)",
        "class ThreadingUnixStreamServer(WeakKeyDictionary):",
        "http://localhost:8080/a1b2c3",
        "-----BEGIN PRIVATE KEY----- is how such files start " * 20_000,
    ]
    texts = [
        template.replace("*", secret)
        for template, secret in secrets_by_template.items()
    ]
    expected = [template.replace("*", "[SECRET]") for template in secrets_by_template]
    redacted_df = redact_secrets(make_documents_df(spark, texts + benign_texts), model)
    assert collect_by_doc_id(redacted_df, "text") == expected + benign_texts


def test_recall_and_calibration_hold_on_unseen_examples(model):
    examples = list(generate_synthetic_examples(2_000, seed=99))
    labelled_candidates = [
        (candidate.snippet(text), candidate.kind, examples[index].is_secret)
        for index, text, candidates in find_candidates(
            pa.array([example.text for example in examples])
        )
        for candidate in candidates
        if candidate.start < examples[index].end
        and examples[index].start < candidate.end
    ]
    snippets, kinds, labels = zip(*labelled_candidates)
    probabilities = model.probabilities(snippets)
    kinds = np.array(kinds)
    labels = np.array(labels)
    for kind, threshold in model.thresholds.items():
        assert (
            probabilities[labels & (kinds == kind)] >= threshold
        ).mean() >= SecretTrainingConfig.recall
        assert (probabilities[~labels & (kinds == kind)] >= threshold).mean() < 0.03
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_lowers_thresholds_to_preserve_recall_with_noisy_labels(spark):
    rng = Random(4)
    rows = [
        ("token", "", f"{rng.getrandbits(80):x}", None, n % 4 == 0)
        for n in range(1_000)
    ]
    noisy_model = fit_secret_model(
        create_small_dataframe(spark, rows, FINDING_SCHEMA),
        SecretTrainingConfig(steps=10),
    )
    assert noisy_model.thresholds["token"] < 0.3
    with pytest.raises(ValueError, match="both secret and harmless"):
        fit_secret_model(create_small_dataframe(spark, rows[::4], FINDING_SCHEMA))


def test_thresholds_meet_held_out_recall_regardless_of_weak_label_count(spark):
    rng = Random(5)
    hard_rows = [
        ("token", "", f"{rng.getrandbits(80):x}", "", n % 4 == 0) for n in range(2_000)
    ]
    easy_rows = [
        ("token", "Bearer ", f"{BARE_KEY}{n}", "", True) for n in range(40_000)
    ]
    findings_df, weak_labels_df = (
        create_small_dataframe(spark, rows, FINDING_SCHEMA)
        for rows in (hard_rows, easy_rows)
    )
    config = SecretTrainingConfig(max_findings=200, max_presumed=50, steps=30)
    model = fit_secret_model(findings_df, config, weak_labels_df)
    held_out_df = findings_df.filter("is_secret and pmod(hash(value), 4) = 0")[
        "before", "value", "after"
    ]
    probabilities = model.probabilities(held_out_df.collect())
    assert (probabilities >= model.thresholds["token"]).mean() >= config.recall


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = charnet.CharacterNetwork.untrained(rng)
    network = charnet.CharacterNetwork(*(param.astype(float) for param in weights))
    snippets = [("key ", BARE_KEY, ""), ("", "plain words", " é")]
    labels = np.array([1, 0])

    def compute_loss():
        logits = network.logits(snippets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for param, gradient in zip(
        network, network.gradients(snippets, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-8, param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_long_candidate_is_not_truncated(model, monkeypatch):
    snippets = [("", "a" * 50_000 + suffix, "") for suffix in ("", BARE_KEY)]
    chunked_logits = model.network.logits(snippets)
    monkeypatch.setattr(charnet, "_SLAB", 1 << 20)
    assert chunked_logits == pytest.approx(model.network.logits(snippets), abs=1e-4)
    assert chunked_logits[1] > chunked_logits[0]


def test_query_reports_rule_match_counts_spans_and_digest(spark, sample_dir):
    docs_df = corpus.read_corpus_table(spark, sample_dir, "documents")
    texts_by_id = dict(docs_df["doc_id", "text"].collect())
    result_df = queries.secret_scan(spark, sample_dir)
    for row in result_df.collect():
        spans = find_rule_spans(texts_by_id.pop(row.doc_id), whole_matches=True)
        expected_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULE_KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )
    assert not texts_by_id


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    expected_by_text = {
        None: "",
        "token=abcde": "",
        "token=abcdef": "assign:0:12",
        f"😀 my_API_key' : '{HEX}'": "assign:5:49,hex:17:49",
        f"{HEX} Secret=AKIA{'X7' * 8}": "hex:0:32,assign:33:60,access:40:60",
        f"{HEX[:23]}apikey=abcdef": "hex:0:24,assign:23:36",
    }
    make_documents_df(spark, expected_by_text).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(rows, expected_by_text.values(), strict=True):
        rule_spans = [
            span for span in row.spans.split(",") if span.startswith(RULE_KINDS)
        ]
        assert ",".join(rule_spans) == expected_spans
        assert row[1:4] == tuple(expected_spans.count(kind) for kind in RULE_KINDS)
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
