import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import repeats
from ledgerstar.llm.repeats import (
    document_repeat_digests,
    documents_without_repeated_lines,
    line_chunks,
    remove_repeated_line_chunks,
    remove_repeated_substrings,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def make_numbered_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def reference_retained_words(texts, width):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed = WORD_PATTERN.findall(texts[doc_id] or ""), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id] = (
            len(words),
            removed,
            [word for i, word in enumerate(words) if i not in removed],
        )
    return results


def test_removes_duplicate_passage_at_any_offset(make_documents):
    passage = make_numbered_words("shared ", 60)
    texts = {
        offset: "\n".join(
            [
                *make_numbered_words(f"a{offset} ", offset),
                *passage,
                *make_numbered_words(f"z{offset} ", 3),
            ]
        )
        for offset in range(8)
    }
    cleaned = {
        row.doc_id: row
        for row in remove_repeated_line_chunks(make_documents(texts.items())).collect()
    }
    assert cleaned[0].text == texts[0]
    for offset in range(1, 8):
        retained = cleaned[offset].text.split("\n")
        assert retained == [
            line
            for line in texts[offset].split("\n")
            if line in retained or line not in passage
        ]
        assert not set(retained) & set(passage)
        assert (cleaned[offset].n_lines, cleaned[offset].n_removed_lines) == (
            63 + offset,
            63 + offset - len(retained),
        )


def test_fully_removes_short_duplicate_passages_but_keeps_single_lines(make_documents):
    texts, expected = {}, {}
    for case in range(60):
        passage, separator = make_numbered_words(
            f"shared {case} ", 1 + case % 6
        ), "\n" * (1 + case // 30)
        before, after = make_numbered_words(
            f"before {case} ", case % 4
        ), make_numbered_words(f"after {case} ", case % 5)
        texts[case] = expected[case] = separator.join(
            [f"head {case}", *passage, f"tail {case}"]
        )
        texts[100 + case] = (
            "".join(line + separator for line in [*before, *passage, *after])
            + f"end {case}"
        )
        retained = [
            *before,
            *(passage if len(passage) == 1 else []),
            *after,
            f"end {case}",
        ]
        expected[100 + case] = separator.join(retained)
    cleaned_df = remove_repeated_line_chunks(make_documents(texts.items()), seeds=32)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


def test_line_deduplication_matches_brute_force(make_documents):
    rng, seen, expected = random.Random(0), set(), {}
    texts = {
        doc_id: "\n".join(
            rng.choices(make_numbered_words("line ", 20), k=rng.randrange(1, 15))
        )
        for doc_id in range(80)
    }
    for doc_id, text in texts.items():
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 2, len(lines) + 1):
                if tuple(lines[start:end]) in seen:
                    removed.update(range(start, end))
                seen.add(tuple(lines[start:end]))
        expected[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    cleaned_df = remove_repeated_line_chunks(
        make_documents(texts.items()), seeds=32, min_chunk_bytes=0
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


@pytest.mark.parametrize("seeds", [1, 3, 12])
def test_chunk_boundaries_depend_on_content_not_offset(seeds):
    passage = [f"line {i} of the passage".encode() for i in range(400)]

    def get_passage_chunks(n_before, n_after):
        lines = [f"other line {i}".encode() for i in range(n_before + n_after)]
        chunks = line_chunks(
            [*lines[:n_before], *passage, *lines[n_before:]], seeds, 16
        )
        return [
            (first - n_before, last - n_before, key)
            for first, last, _, _, key in chunks
            if n_before <= first < last < n_before + 400
        ]

    chunks = get_passage_chunks(1, 1)
    assert all(
        get_passage_chunks(n_before, n_after) == chunks
        for n_before, n_after in [(2, 9), (7, 1), (100, 3)]
    )
    assert len({last - first for first, last, _ in chunks}) > 1 and len(
        chunks
    ) == pytest.approx(400 * (1 - 0.5**seeds), rel=0.15)


@pytest.mark.parametrize(("seeds", "least_found"), [(1, 0.2), (12, 0.93)])
def test_chunk_match_removes_entire_passage_and_preserves_other_lines(
    make_documents, seeds, least_found
):
    texts = {}
    passages = {
        case: [
            *make_numbered_words(f"shared passage {case} ", 2 + case % 2 * 30),
            *"}]"[: case % 4],
        ]
        for case in range(400)
    }
    for case, passage in passages.items():
        texts[case] = "\n".join([f"head {case}", "of a text", *passage, f"tail {case}"])
        texts[1000 + case] = "\n".join(
            [f"before {case}", *passage, f"after {case}", "}", "}"]
        )
    cleaned = dict(
        remove_repeated_line_chunks(make_documents(texts.items()), seeds)
        .select("doc_id", "text")
        .collect()
    )
    detected = [
        case
        for case in passages
        if cleaned[1000 + case] == f"before {case}\nafter {case}\n}}\n}}"
    ]
    assert all(
        cleaned[doc_id] == text
        for doc_id, text in texts.items()
        if doc_id - 1000 not in detected
    )
    assert (
        sum(case % 2 for case in detected) == 200
        and len(detected) - 200 >= 200 * least_found
    )


def test_blank_lines_are_ignored_when_matching_and_removed_with_preceding_line(
    make_documents,
):
    paragraphs = make_numbered_words("paragraph ", 40)
    double_spaced = "\n" + "\n\n".join(paragraphs) + "\n\n"
    texts = {
        1: double_spaced,
        2: double_spaced,
        3: "\n \t\n\r\n".join(paragraphs),
        4: "\n\n",
        5: "\n\n",
    }
    rows = remove_repeated_line_chunks(make_documents(texts.items())).collect()
    assert {row.doc_id: row.text for row in rows} == texts | {2: "", 3: ""}
    assert all(row.n_removed_lines == (0 if row.text else row.n_lines) for row in rows)


def test_line_deduplication_handles_edge_case_rows(make_documents):
    passage = "\n".join(make_numbered_words("verse ", 9))
    long_text = "\n".join(make_numbered_words("row ", 20_000))
    unchanged = [
        (1, passage),
        (1, passage),
        (None, passage),
        (3, None),
        (4, ""),
        (5, "lone"),
        (6, "lone"),
        (7, "lone\n \n"),
    ]
    unchanged += [
        (8, "lone\n \n"),
        (9, long_text),
        (11, "a\nb"),
        (11, "c\nd"),
        (12, "a\nB"),
    ]
    cleaned_df = remove_repeated_line_chunks(
        make_documents(
            [*unchanged, (2, passage), (10, long_text), (13, "echo\n" * 47 + "echo")]
        )
    )
    rows = cleaned_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [*unchanged, (2, ""), (10, ""), (13, "echo")]
    )
    assert {row.n_lines for row in rows if row.doc_id == 3} == {0}
    assert {(row["a.b"], row.lines, row.found) for row in rows} == {("extra",) * 3}
    assert remove_repeated_line_chunks(make_documents([])).isEmpty()


def test_chunk_hash_collisions_are_resolved_by_comparing_bytes(
    make_documents, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda column: (F.hash(column) * 0).cast("long"))
    real_line_chunks = repeats.line_chunks
    monkeypatch.setattr(
        repeats,
        "line_chunks",
        lambda *args: [(*chunk[:-1], 0) for chunk in real_line_chunks(*args)],
    )
    text_a = "the first line\nthe second line"
    text_b = "the third line\nthe fourth line"
    cleaned_df = remove_repeated_line_chunks(
        make_documents([(1, text_a), (2, text_b), (3, text_b)])
    )
    assert sorted(map(tuple, cleaned_df.select("doc_id", "text").collect())) == [
        (1, text_a),
        (2, text_b),
        (3, ""),
    ]


def test_removes_duplicates_and_preserves_distinct_lines_in_sample(
    spark, sample_dir, sample_texts
):
    cleaned = dict(
        documents_without_repeated_lines(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert cleaned.keys() == sample_texts.keys()
    lines_before = {""}
    lines_after = {""}
    seen = set()
    for doc_id, text in sorted(sample_texts.items()):
        lines_before.update(text.split("\n"))
        lines_after.update(cleaned[doc_id].split("\n"))
        assert len(lines_after) == len(lines_before)
        assert cleaned[doc_id] == "" or text not in seen or "\n" not in text
        seen.add(text)
    assert lines_after == lines_before and "" in cleaned.values()


def test_repeat_digests_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, (n_words, removed, retained) in reference_retained_words(
            sample_texts, 20
        ).items()
    ]
    assert (
        sorted(map(tuple, document_repeat_digests(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("width", "max_fan_out", "shuffles"),
    [(7, 4096, 1), (20, 4096, 1), (20, 5, 2), (7, 3, 3)],
)
def test_repeats_match_brute_force_across_alignments_and_lengths(
    make_documents, capsys, width, max_fan_out, shuffles
):
    rng = random.Random(width)
    source = make_numbered_words("s", 4000)
    texts = {-(2**63): " ".join(source)}
    for case in range(120):
        start, length = 30 * case + rng.randrange(7), width - 1 + case % 3
        words = [
            *make_numbered_words(f"b{case}_", rng.randrange(12)),
            *source[start : start + length],
            *make_numbered_words(f"e{case}_", case % 2),
        ]
        texts[rng.randrange(-(2**62), 2**62)] = rng.choice(
            [" ", "\t", " \r\n"]
        ).join(["", *words])
    texts |= {
        case: " ".join(rng.choices("ab", [9, 1], k=rng.randrange(200)))
        for case in range(40)
    }

    documents_df = make_documents(texts.items())
    cleaned_df = remove_repeated_substrings(
        documents_df, width, text_bytes_per_bucket=4000, max_fan_out=max_fan_out
    )
    cleaned_df.explain()
    assert (
        len(re.findall(r"Exchange .*pmod\(bucket", capsys.readouterr().out)) == shuffles
    )
    actual = {
        row.doc_id: (
            row.n_words,
            {
                start + offset
                for start, length in row.repeats
                for offset in range(length)
            },
            WORD_PATTERN.findall(row.text),
        )
        for row in cleaned_df.collect()
    }
    assert actual == reference_retained_words(texts, width)


def test_substring_deduplication_handles_edge_case_rows(make_documents):
    text_a, text_b, long_text = (
        " ".join(make_numbered_words(*args))
        for args in [("r", 20), ("o", 25), ("l", 70_000)]
    )
    unchanged = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (None, text_a),
        (3, None),
        (4, ""),
        (5, "short"),
        (6, "short"),
        (7, long_text),
    ]
    rows = [
        *unchanged,
        (2, f" head\n{text_a}  tail\n"),
        (2, "tiny"),
        (8, f"{long_text} end"),
        (9, text_b),
    ]
    actual = (
        remove_repeated_substrings(make_documents(rows))
        .select("doc_id", "text", "n_removed")
        .collect()
    )
    changed = [
        (2, " head\ntail\n", 20),
        (2, "tiny", 0),
        (8, "end", 70_000),
        (9, "", 25),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*((*row, 0) for row in unchanged), *changed]
    )
    assert remove_repeated_substrings(make_documents([])).isEmpty()
    assert (
        remove_repeated_substrings(make_documents([(1, "too short")])).first().n_words
        == 2
    )
