from creaseline.llm.near_duplicates import drop_near_duplicates
from creaseline.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    evaluate_quality,
)
from tests.llm.made_up import (
    assert_columns_untouched,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support.rows import collect_column

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_quality_metrics_match_hand_computed_values(spark):
    phrase = "a b c d e f g h i"
    texts = (
        "é#  <b>\n\n \né#  <b>\né# <b>",
        f"{phrase} {random_text(42, 1)} {phrase}",
        f"{phrase} {random_text(41, 1)} {phrase}",
        "la " * 9,
        None,
        "",
    )
    rows = (
        evaluate_quality(documents(spark, *texts))
        .orderBy("doc_id")
        .select(*MEASURES)
        .collect()
    )
    assert rows[0] == (6, 15, 9, 1, 0, True)
    assert [
        (row.n_words, row.n_repeat_words, row.base_failed) for row in rows[1:4]
    ] == [
        (60, 18, False),
        (59, 18, True),
        (9, 9, True),
    ]
    assert rows[4] == rows[5] == (0, 0, 0, 0, 0, True)


def test_lines_are_counted_per_host_after_normalising(spark):
    footers = ["Page 1 of 9.", "page 2 of 9", "PAGE 3  OF 9!", "Page 4 of 8\r"]
    rows = [
        *((i, f"{random_text(30, i)}\n{line}", None) for i, line in enumerate(footers)),
        *((i, random_text(30, i) + f"\n{footers[0]}" * 2, "b") for i in (10, 11, 12)),
    ]
    quality_df = evaluate_quality(documents(spark, *rows))
    assert collect_column(quality_df, "removed_lines", "doc_id") == [[1]] * 4 + [[]] * 3


def test_line_is_removed_only_above_host_percent_threshold(spark):
    texts = [
        random_text(30, i) + "\nMenu" * (i < 5) + "\nHome" * (i < 6) for i in range(20)
    ]
    quality_df = evaluate_quality(
        documents(spark, *texts), QualityThresholds(max_line_percent=25)
    )
    assert (
        collect_column(quality_df, "removed_lines", "doc_id")
        == [[2]] * 5 + [[1]] + [[]] * 14
    )


def test_frequent_phrase_is_removed_regardless_of_host_size(spark):
    def make_footer(i):
        return (
            "\nShare this page" * (i < 21)
            + "\nYes" * (i < 21)
            + "\nThank you" * (i < 20)
        )

    texts = [random_text(25, i) + make_footer(i) for i in range(2500)]
    quality_df = evaluate_quality(documents(spark, *texts))
    assert (
        collect_column(quality_df, "removed_lines", "doc_id")
        == [[1]] * 21 + [[]] * 2479
    )


def test_cleaning_removes_boilerplate_and_short_documents_but_keeps_duplicates(spark):
    banner = random_text(30, "banner")
    article = random_text(40, "article")
    rows = [
        (1, f"{banner}\n{random_text(30, 1)}\n\n{random_text(140, 2)}\n{banner}", "a"),
        (2, f"{banner}\n{random_text(29, 3)}", "a"),
        (3, f"{random_text(30, 4)}\n{banner}", "a"),
        (None, f"{random_text(35, 5)}\n{banner}", "a"),
        *[(doc_id, article, "a") for doc_id in (4, 5, 6, 7, 7)],
        (7, "too short", "a"),
        (8, None, None),
    ]
    docs = with_clashing_columns(documents(spark, *rows))
    cleaned_df = apply_quality_rules(docs)
    assert_columns_untouched(cleaned_df, docs)
    assert cleaned_df.orderBy("doc_id").select("doc_id", "text").collect() == [
        (None, random_text(35, 5)),
        (1, f"{random_text(30, 1)}\n\n{random_text(140, 2)}"),
        (3, random_text(30, 4)),
        *[(doc_id, article) for doc_id in (4, 5, 6, 7, 7)],
    ]


def make_near_duplicates(seed, count):
    """Return ten-line texts that differ only in their last word."""
    body = "\n".join(random_text(20, f"{seed} {line}") for line in range(10))
    return [f"{body} {random_text(1, f'{seed} ending {i}')}" for i in range(count)]


def test_cleaning_and_deduplication_keep_one_near_duplicate_intact(spark):
    few = make_near_duplicates("few", 4)
    many = make_near_duplicates("many", 40)
    cleaned_df = apply_quality_rules(documents(spark, *few, *many))
    assert collect_column(cleaned_df, "text", "doc_id") == few + many
    assert collect_column(drop_near_duplicates(cleaned_df), "text", "doc_id") == [
        few[0],
        many[0],
    ]


def test_shared_boilerplate_is_removed_from_near_duplicates(spark):
    banner = random_text(60, "banner")
    articles = [
        *make_near_duplicates("article", 5),
        random_text(80, 1),
        random_text(80, 2),
    ]
    stubs = [random_text(2, i) for i in range(10, 15)]
    docs = documents(spark, *(f"{banner}\n{text}" for text in articles + stubs))
    assert collect_column(apply_quality_rules(docs), "text", "doc_id") == articles


def test_mostly_boilerplate_documents_are_dropped_when_not_near_duplicates(spark):
    texts = [f"{random_text(60, 'template')}\n{random_text(15, i)}" for i in range(4)]
    assert (
        collect_column(evaluate_quality(documents(spark, *texts)), "kept")
        == [False] * 4
    )
