"""Test secret and PII scanning. All keys, names, addresses and numbers are synthetic test data."""

import random
import re
import string
import uuid
from hashlib import sha256

import pytest

from rateloom.llm import pii_labelers, plans, secret_scan
from rateloom.llm.pii import fit_pii_model, scan_personal_data
from rateloom.llm.secret_scan import scan_secrets
from rateloom.llm.spans import summarize_spans
from rateloom.llm.tokens import vocabulary_path
from tests.llm.support import prose, make_texts_df
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def plain_secrets(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def plain_personal_data(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(get_digits(value)[::-2])
            + sum(doubled[digit] for digit in get_digits(value)[-2::-2])
        ) % 10 == 0

    detectors = [
        ("email", "@", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            ".",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            "",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(get_digits(value)) <= 19 and is_luhn_valid(value),
        ),
        (
            "phone",
            "+",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, required_substring, pattern, is_valid in detectors
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_secrets(documents):
    return scan_secrets(documents, vocabulary_path(plans.RANKS_FILE))


SCAN_CASES = pytest.mark.parametrize(
    ("scan", "kinds", "plain"),
    [
        pytest.param(find_secrets, secret_scan.BASE_KINDS, plain_secrets, id="secrets"),
        pytest.param(
            scan_personal_data,
            list(pii_labelers.BASE_KINDS),
            plain_personal_data,
            id="personal",
        ),
    ],
)


def assert_base_spans_match(documents, scan, kinds, reference_scan):
    expected = []
    for doc_id, text in collect_rows(documents.select("doc_id", "text")):
        spans = reference_scan(text or "")
        digest = sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in kinds),
                digest,
            )
        )
    scanned_df = scan(documents)
    assert scanned_df.columns == [*documents.columns, "spans", "masked_text"]
    assert_same_rows(summarize_spans(scanned_df, kinds).drop("spans"), expected)
    assert scanned_df.filter(
        "size(spans) = 0 AND masked_text IS DISTINCT FROM text"
    ).isEmpty()


@SCAN_CASES
def test_base_spans_match_reference_regexes(documents, scan, kinds, plain):
    assert_base_spans_match(documents, scan, kinds, plain)


@SCAN_CASES
def test_base_spans_match_reference_regexes_on_fuzzed_input(spark, scan, kinds, plain):
    rng = random.Random(1)
    parts = "ToKen= ſecret: api_key' = AKIA 0A1B2C3D abcdef012345 𝔘 a@b.c @ _ . . 1.2 256 007 - +1 ( 4242 ٣".split()
    texts = [
        "".join(rng.choices([*parts, " ", '"', "42424242"], k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    assert_base_spans_match(make_texts_df(spark, texts), scan, kinds, plain)


def test_random_keys_are_masked_and_public_identifiers_are_not(spark):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        )
        for _ in range(500)
    ]
    non_secrets = [
        str(uuid.UUID(int=rng.getrandbits(128))),
        sha256(b"public").hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "Donaudampfschifffahrtsgesellschaftskapitaen getHTTPResponseCode2xx MAX_RETRY_COUNT_PER_HOST",
        "/usr/lib/x86_64-linux-gnu/libssl 2024-03-01T10-15-30 12345678901234567890",
    ]
    scanned_df = find_secrets(
        make_texts_df(spark, [*(f"𝔘se ghp_{key} here" for key in keys), *non_secrets])
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    masked = [
        text
        for _, text in sorted(collect_rows(scanned_df.select("doc_id", "masked_text")))
    ]
    assert (
        masked[:500].count("𝔘se [SECRET] here") >= 495 and masked[500:] == non_secrets
    )


def test_overlapping_secrets_get_one_mask(spark):
    scanned_df = find_secrets(make_texts_df(spark, [f"a token = {'ab12' * 8} b"]))
    assert collect_rows(scanned_df.select("masked_text")) == [("a [SECRET] b",)]
    assert (
        summarize_spans(scanned_df, secret_scan.BASE_KINDS).first().spans
        == "assign:2:42,hex:10:42"
    )


def generate_pii_samples(seed, count):
    """Yield (text, expected PII values) pairs. Each text has one candidate span, which may or may not be PII."""
    rng = random.Random(seed)
    for i in range(count):
        first_name = rng.choice(["Anna", "Pedro", "Klaus"])
        last_name = rng.choice(["Miller", "Dubois", "Zwettl"])
        digits = rng.randint(100, 599)
        date = f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.19{rng.randint(40, 99)}"
        prefix, value, is_pii = rng.choice(
            [
                ("we met", f"{first_name} {last_name}", True),
                ("ask Dr.", last_name, True),
                ("call", f"({digits}) 555-0{digits}", True),
                ("phone", f"030 {digits}{digits}11", True),
                ("ssn", f"{digits}-12-3{digits}", True),
                ("born", date, True),
                ("lives at", f"{digits} Elm Street", True),
                ("mail", f"{first_name.lower()} [at] example [dot] org", True),
                ("account", "GB82 WEST 1234 5698 7654 32", True),
                ("from", f"2001:db8::{digits}", True),
                ("printed", date, False),
                ("under the", "General Public License", False),
                ("near", "Lake Victoria", False),
                ("invoice", f"{digits}4455{digits}", False),
                ("chapter", f"{digits} Closing Remarks", False),
            ]
        )
        yield f"{prose(seed + i, 5)} {prefix} {value} {prose(-i, 5)}", [value] * is_pii


def test_pii_classifier_is_accurate_on_held_out_texts(spark):
    model = fit_pii_model(
        make_texts_df(spark, [text for text, _ in generate_pii_samples(1, 3000)]),
        max_training_spans=1000,
    )
    texts, expected = zip(*generate_pii_samples(10_000, 1000), strict=True)
    scanned_rows = (
        scan_personal_data(make_texts_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    predictions = [
        [row.text[span.start : span.end] for span in row.spans] for row in scanned_rows
    ]
    assert (
        sum(
            prediction == label
            for prediction, label in zip(predictions, expected, strict=True)
        )
        >= 980
    )


def test_pii_is_masked_by_entity_type(spark):
    scanned_df = scan_personal_data(
        make_texts_df(spark, ["Dear Anna Miller, 10.0.0.1 wrote to jo@example.org."])
    )
    assert collect_rows(scanned_df.select("masked_text")) == [
        ("Dear [NAME], [IP] wrote to [EMAIL].",)
    ]


@pytest.mark.parametrize("plan", [plans.secret_findings, plans.personal_data_findings])
def test_documents_without_base_spans_are_rarely_flagged(spark, sample_dir, plan):
    findings = plan(spark, sample_dir).filter("spans != ''").collect()
    assert (
        findings
        and sum(row.base_sha256 == sha256().hexdigest() for row in findings) <= 2
    )
