"""Tests for secret scanning. All credentials in this file are synthetic."""

import random
import string

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_physical_plan, rows, table
from tillwise.llm.secret_scan import (
    SecretForest,
    find_candidates,
    redact_secrets,
    scan_secrets,
    secret_score,
    train_secret_forest,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def files(spark, records):
    return table(spark, "doc_id long, source string, text string", records)


def generate_labelled_lines(seed):
    """Return (path, line, label) tuples. Each negative differs from a secret in one feature type."""
    rng = random.Random(seed)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    hex_digits = "0123456789abcdef"
    alphanumeric = string.ascii_letters + string.digits
    placeholder = "".join(
        rng.sample(["Your", "Secret", "Token", "Here", "Change", "This"], 4)
    )
    return [
        ("app/config.py", f'token = "{random_string(hex_digits, 40)}"', True),
        ("app/config.py", f"password: {random_string(alphanumeric, 20)}", True),
        ("app/config.py", f'commit = "{random_string(hex_digits, 40)}"', False),
        ("app/tests/data.py", f'token = "{random_string(hex_digits, 40)}"', False),
        ("app/config.py", f"password: {placeholder}", False),
        ("app/config.py", f'token = "{"x" * rng.randrange(30, 50)}"', False),
    ]


@pytest.fixture(scope="module")
def forest(spark):
    lines = [line for seed in range(60) for line in generate_labelled_lines(seed)]
    labelled_df = files(
        spark, [(int(label), path, text) for path, text, label in lines]
    )
    return train_secret_forest(
        find_candidates(labelled_df).selectExpr("*", "doc_id = 1 is_secret")
    )


def test_candidates_have_exact_offsets_and_context(spark):
    values = [
        "MADEUP0123456789KEY",
        "hunter2-hunter2",
        "c2VjcmV0IG1hZGUgdXA=",
        "p4ss!word",
    ]
    text = (
        "{} \U0001f381 pwd='{}' é\n{}, averyveryverylongplainword db://app:{}@h".format(
            *values
        )
    )
    candidates = (
        find_candidates(files(spark, [(1, None, text)])).orderBy("start").collect()
    )
    assert [(row.start, row.value) for row in candidates] == [
        (text.index(v), v) for v in values
    ]
    assert candidates[1][1:] == ("", 27, values[1], " \U0001f381 pwd='", "' é\n")


def test_forest_filters_false_positives_from_held_out_candidates(spark, forest):
    lines = [line for seed in range(100, 130) for line in generate_labelled_lines(seed)]
    docs = files(spark, [(n, path, text) for n, (path, text, _) in enumerate(lines)])
    predictions = rows(scan_secrets(docs, forest), "doc_id", "is_secret")
    correct = [
        pred == label
        for (_, pred), (_, _, label) in zip(predictions, lines, strict=True)
    ]
    assert min(sum(correct[category::6]) for category in range(6)) >= 29


def test_score_is_mean_of_tree_predictions(spark):
    # The first tree is a single leaf. The second splits on length <= 4, then on length <= 2.
    length_forest = SecretForest(
        roots=[0, 1],
        features=[0] * 6,
        thresholds=[0, 4, 2, 0, 0, 0],
        lefts=[0, 2, 3, 3, 4, 5],
        rights=[0, 5, 4, 3, 4, 5],
        shares=[0.5, 9, 9, 0.0, 0.5, 1.0],
        depth=3,
    )
    findings = table(
        spark, FINDINGS_SCHEMA, [("x" * n, "", "", "", None) for n in (2, 3, 4, 5)]
    )
    assert rows(findings.select(secret_score(length_forest))) == [
        (0.25,),
        (0.5,),
        (0.5,),
        (0.75,),
    ]


def test_scan_uses_no_udfs_and_truncates_secrets(spark, forest, tmp_path):
    path, text, _ = generate_labelled_lines(7)[0]
    files(spark, [(1, path, text)]).write.parquet(str(tmp_path / "docs"))
    findings = scan_secrets(spark.read.parquet(str(tmp_path / "docs")), forest)
    assert not [
        node
        for node in ("Python", "Arrow", "UDF", "RDD")
        if node in get_physical_plan(findings)
    ]
    assert rows(findings.drop("score")) == [(1, 9, 40, f"{text[9:13]}...", True)]


def test_redaction_masks_secrets_and_preserves_other_text(spark, forest):
    token, password, commit, *_ = (text for _, text, _ in generate_labelled_lines(9))
    texts = [f"é {token}\n{commit}\n{password}", *EDGE_CASE_TEXTS]
    docs = files(spark, [(n, "app/config.py", text) for n, text in enumerate(texts)])
    redacted_df = docs.select("doc_id", redact_secrets("text", forest, mask="?"))
    assert rows(redacted_df) == list(
        enumerate([f'é token = "?"\n{commit}\npassword: ?', *EDGE_CASE_TEXTS])
    )
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, forest):
    assert scan_secrets(
        files(spark, [(1, None, text) for text in EDGE_CASE_TEXTS]), forest
    ).isEmpty()
    assert scan_secrets(files(spark, []), forest).isEmpty()
    line = generate_labelled_lines(8)[0][1]
    records = [
        (None, None, line),
        (2, "a", line),
        (2, "a", line),
        (3, "a", f"{line}\n" * 3000),
    ]
    findings = scan_secrets(with_conflicting_columns(files(spark, records)), forest)
    long_doc_matches = [(3, 9 + 51 * n) for n in range(3000)]
    assert rows(findings, "doc_id", "start") == [(None, 9), (2, 9), *long_doc_matches]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([None], 1), ([False], 0), ([True], 1)]
)
def test_fewer_than_two_classes_yield_constant_forest(spark, labels, score):
    findings = table(
        spark, FINDINGS_SCHEMA, [(None, None, None, None, label) for label in labels]
    )
    docs = files(spark, [(1, "", "key=madeup123")])
    assert rows(
        scan_secrets(docs, train_secret_forest(findings), threshold=1), "is_secret"
    ) == [(score == 1,)]
