from tallygrid.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)

BANNER = "Accept all cookies to continue reading this page"


def test_keeps_repeated_line_only_in_document_with_largest_id(spark):
    texts = [
        f"a\n{BANNER}\nb",
        f" {BANNER.upper()}\r\nc",
        BANNER,
        f"{BANNER}\n\n{BANNER}\n",
        f"{BANNER}\n\t{BANNER}",
    ]
    cleaned = drop_repeated_lines(with_conflicting_columns(documents(spark, texts)))
    assert [
        (row["text"], row["n_lines"], row["n_dropped"])
        for row in collect_sorted(cleaned)
    ] == [
        ("a\nb", 3, 1),
        ("c", 2, 1),
        ("", 1, 1),
        ("\n", 4, 2),
        (texts[4], 2, 0),
    ]
    assert not uses_python_udf(cleaned)


def test_keeps_short_rare_and_differently_accented_lines(spark):
    texts = [f"{'é' * 39}\n{accent * 40}" for accent in "éééÉÉ"] + [
        "\n".join([BANNER] * 9)
    ] * 4
    assert [
        row["text"]
        for row in collect_sorted(drop_repeated_lines(documents(spark, texts)))
    ] == texts


def test_document_frequency_counts_distinct_non_null_ids(spark):
    docs = documents(
        spark,
        [BANNER, BANNER, f"own\n{BANNER}", BANNER, BANNER],
        ids=[1, 1, 1, 2, None],
    )
    assert not any(
        row["n_dropped"]
        for row in collect_sorted(drop_repeated_lines(docs, min_documents=3))
    )
    cleaned = collect_sorted(drop_repeated_lines(docs, min_documents=2))
    assert sorted(row["text"] for row in cleaned[:3]) == ["", "", "own"]
    assert [row["text"] for row in cleaned[3:]] == [BANNER, BANNER]


def test_handles_edge_case_texts_long_text_and_empty_input(spark):
    long_text = "\n".join(f"{BANNER}\n{i}" for i in range(50_000))
    *edge_case_rows, long_row, _ = collect_sorted(
        drop_repeated_lines(
            documents(spark, [*EDGE_CASE_TEXTS, long_text, BANNER]), min_documents=2
        )
    )
    assert [(row["text"], row["n_lines"]) for row in edge_case_rows] == [
        (t or "", (t or "").count("\n") + 1) for t in EDGE_CASE_TEXTS
    ]
    assert long_row["text"] == "\n".join(map(str, range(50_000)))
    assert drop_repeated_lines(documents(spark, [])).count() == 0
