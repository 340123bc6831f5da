"""Test that license detection finds notices at any offset and agrees with brute-force template matching."""

import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    uses_python_worker,
    table,
    generate_text,
)
from wardcast.llm import licenses
from wardcast.llm.license_templates import LICENSE_TEMPLATES
from wardcast.llm.licenses import ScanSettings, detect_licenses, build_license_report
from wardcast.llm.queries import document_licenses


def trigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def report(spark, rows, templates_df=None):
    docs_df = make_documents_df(spark, rows)
    return build_license_report(docs_df, detect_licenses(docs_df, templates_df))


def test_lsh_bands_meet_recall_target_for_every_passage_size():
    settings = ScanSettings()
    sizes = range(1, settings.passage + 1)
    assert [settings.band_rows(size) for size in sizes] == [1, 1, 1, 2, 2]
    assert all(
        settings.collision_probability(size, settings.band_rows(size)) >= 0.9999
        for size in sizes
    )


def test_corpus_licenses_match_brute_force(spark, small_data):
    actual = collect_by_id(document_licenses(spark, small_data))
    templates = [
        (family, name, trigrams(text)) for family, name, text in LICENSE_TEMPLATES
    ]
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        doc_ngrams = trigrams(row["text"])
        scores = sorted(
            (len(ngrams & doc_ngrams) / len(ngrams), family, name)
            for family, name, ngrams in templates
        )
        max_containment = {family: containment for containment, family, _ in scores}
        expected = {
            name
            for containment, family, name in scores
            if containment == max_containment[family] >= 0.8
        }
        assert actual[row["doc_id"]].licenses == sorted(expected)
    assert len({row.license for row in actual.values()}) > 4


def test_detects_every_template_at_any_offset_without_matching_related_licenses(spark):
    cases = [
        (name, text, offset)
        for _, name, text in LICENSE_TEMPLATES
        for offset in range(9)
    ]
    texts = [
        f"{generate_text(offset, offset)}\n{text.upper()} {generate_text(1, offset % 3)}"
        for _, text, offset in cases
    ]
    actual = collect_by_id(report(spark, enumerate(texts)))
    assert [actual[n].licenses for n in range(len(cases))] == [
        [name] for name, _, _ in cases
    ]


def test_handles_edited_notices_multiple_licenses_and_edge_case_rows(spark):
    edited = LICENSE_TEMPLATES[2][2].replace("any person", "any entity")
    dual_license = (
        f"All rights reserved. {generate_text(1, 30_000)} under the MIT license"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, edited),
        (21, dual_license),
        (21, dual_license),
        (22, "under the MIT dome"),
        (None, dual_license),
    ]
    report_df = report(spark, rows)
    actual = {
        doc_id: row for doc_id, row in collect_by_id(report_df).items() if row.licenses
    }
    assert report_df.count() == len(rows)
    assert {doc_id: row.licenses for doc_id, row in actual.items()} == {
        20: ["MIT"],
        21: ["All-Rights-Reserved", "MIT"],
    }
    assert 0.8 < actual[20].containment < actual[21].containment == 1
    assert report(spark, []).count() == 0


def test_distinguishes_licenses_with_common_prefix_by_full_text(spark):
    full_texts = {
        name: text
        for _, name, text in sorted(
            LICENSE_TEMPLATES, key=lambda template: len(template[2])
        )
    }
    names = [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-4-Clause",
        "MIT",
        "MIT-0",
        "JSON",
        "ISC",
        "0BSD",
    ]
    cases = [([name], full_texts[name]) for name in names]
    # The copyright holder's name is fictional.
    customized_texts = {
        name: re.sub(
            r"(?i)the (copyright holder|author)s?", "Example Works", full_texts[name]
        )
        for name in names
    }
    cases += [
        ([name], re.sub(r"\d\.", "*", text)) for name, text in customized_texts.items()
    ]
    cases.append((names[:2], f"{full_texts[names[0]]} {full_texts[names[1]]}"))
    actual = collect_by_id(report(spark, enumerate(text for _, text in cases)))
    assert [actual[n].licenses for n in range(len(cases))] == [
        expected for expected, _ in cases
    ]


def test_custom_templates_replace_defaults(spark):
    rows = [
        ("House", "House-1", "for internal use only"),
        ("House", "Blank", None),
        (None, "Short", "too short"),
    ]
    templates_df = table(
        spark, rows, family=pa.string(), license=pa.string(), text=pa.string()
    )
    report_df = report(
        spark,
        [(1, "For internal use only, too short. All rights reserved.")],
        templates_df,
    )
    assert report_df.first().licenses == ["House-1"]


def test_license_detection_does_not_use_python_workers(spark):
    docs_df = make_documents_df(spark, [(1, "a")]).select("doc_id", "text")
    assert not uses_python_worker(licenses._window_bands(docs_df, ScanSettings()))
    assert not uses_python_worker(detect_licenses(docs_df))
