from datetime import date
from fractions import Fraction

from pyspark.sql import functions as F

from quaywatch.functions import descriptions, markup
from quaywatch.functions.dates import urgency_band, written_date
from quaywatch.functions.draws import weighted_choice
from quaywatch.functions.numbers import divide_half_up, seconds
from quaywatch.functions.replies import reply_fields, without_fences
from quaywatch.functions.text import parse_json, strip
from tests.support import collect_by_key, create_df


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string"):
    """Assert that ``column_fn`` maps each key of ``cases`` to its expected value."""
    input_df = create_df(spark, f"place int, given {input_type}", enumerate(cases))
    results = collect_by_key(
        input_df.select("place", column_fn(F.col("given")).alias("result")),
        "place",
        "result",
    )
    assert {value: results[index] for index, value in enumerate(cases)} == cases


def test_strip_handles_unicode_whitespace(spark):
    assert_maps(
        spark,
        strip,
        {"\xa0\t a b\r\n\N{EM SPACE}": "a b", "\N{IDEOGRAPHIC SPACE}": "", None: None},
    )


def test_parse_json_requires_single_value_matching_schema(spark):
    invalid = [
        '{"a": "b"}',
        '["a"] x',
        '["a"]]',
        '["a"],["b"]',
        "['a']",
        '["a",]',
        '["a"',
        "",
        "null",
        None,
    ]
    cases = {' ["a"] ': ["a"], "[]": [], **dict.fromkeys(invalid)}
    assert_maps(spark, lambda text: parse_json(text, "array<string>"), cases)


def test_ties_round_away_from_zero_without_floating_point_error(spark):
    cases = {1005: 1.01, 1004: 1.0, 285: 0.29, -1005: -1.01, 0: 0.0, None: None}
    assert_maps(spark, lambda ms: divide_half_up(ms, 1000, 2), cases, "bigint")
    assert_maps(spark, seconds, cases, "bigint")


def test_ratio_just_below_half_rounds_down(spark):
    cases = {5 * 10**17 - 1: 0.0, 5 * 10**17: 1.0}
    assert_maps(
        spark, lambda numerator: divide_half_up(numerator, 10**18, 0), cases, "bigint"
    )


def test_divide_half_up_handles_fractional_multiplier_and_zero_denominator(spark):
    assert_maps(
        spark,
        lambda denominator: divide_half_up(F.lit(1), denominator, 2, Fraction(5, 2)),
        {4: 0.63, 0: None},
        "bigint",
    )


def test_written_date_parses_only_supported_formats(spark):
    third_of_may = [
        "May 3, 2026",
        " may\xa0 03 2026\n",
        "MAY 3 2026",
        "5/3/2026",
        "05/03/2026",
        "2026-5-3",
    ]
    invalid = [
        "TBD",
        "June 2026",
        "April 6-9, 2026",
        "2/30/2026",
        "13/2026",
        "Sept 3 2026",
        "May 3,2026",
        "5/3/26",
    ]
    invalid += ["0000-1-1", "2026-05-03 10:00", "", None]
    other_cases = {
        "5/2026": date(2026, 5, 1),
        "Sep 30, 2025": date(2025, 9, 30),
        "February 29 2024": date(2024, 2, 29),
    }
    assert_maps(
        spark,
        written_date,
        dict.fromkeys(third_of_may, date(2026, 5, 3))
        | dict.fromkeys(invalid)
        | other_cases,
    )


def test_urgency_band_boundaries(spark):
    cases = {
        -1: "enforced",
        0: "urgent",
        29: "urgent",
        30: "soon",
        59: "soon",
        60: "later",
        None: None,
    }
    assert_maps(spark, urgency_band, cases, "int")


def test_weighted_choice_upper_bound_is_inclusive(spark):
    cases = {0.0: "a", 70.0: "a", 70.000001: "b", 100.0: "b", 250.0: "b"}
    assert_maps(
        spark, lambda draw: weighted_choice(draw, {"a": 7, "b": 3}), cases, "double"
    )


def test_base_url_strips_trailing_slashes_then_one_md_suffix(spark):
    cases = {
        "x/a.md//": "x/a",
        "x/a.md.md": "x/a.md",
        "x/a/.md": "x/a/",
        "x/a.MD": "x/a.MD",
        "x/a.md\n": "x/a.md\n",
    }
    assert_maps(spark, markup.base_url, cases)


def test_markdown_title(spark):
    cases = {
        "## Sub\n# **Bold** and *slanted*\r\ntext": "Bold and slanted",
        "text\r# not at a line start": "",
        "#\xa0" + "é" * 600: "é" * 500,
    }
    assert_maps(spark, markup.markdown_title, cases)


def test_markdown_synopsis_skips_boilerplate_and_keeps_multiline_tags(spark):
    body = "# Title\r\nSEE ALSO this\nRef:\xa012\nRef: soon\n<b>ok</b>\n <i>kept</i> \x85a <b\nc> d"
    assert_maps(
        spark,
        markup.markdown_synopsis,
        {body: "Ref: soon\nkept\na <b\nc> d", "# Only a title": ""},
    )


def test_markdown_synopsis_appends_lines_until_length_limit_is_exceeded(spark):
    at_limit = ["\N{WRENCH}" * 500] * 3
    over_limit = ["x" * 500, "x" * 500, "x" * 501]
    cases = {
        "\n".join([*at_limit, "last line", "dropped"]): "\n".join(
            [*at_limit, "last line"]
        ),
        "\n".join([*over_limit, "dropped"]): "\n".join(over_limit),
        "y" * 5000: "y" * 2000,
        "abc\n" * 20_000: "abc\n" * 500,
    }
    assert_maps(spark, markup.markdown_synopsis, cases)


def test_html_synopsis_prefers_main_even_if_it_is_empty(spark):
    cases = {
        "<article>b</article><MAIN id=x>a\xa0<script>x<y</script>&amp;<style>p{}</style>{c:d} z</MAIN>": "a &amp; z",
        "<main></main><article>b</article>": "",
        "<nav>menu</nav><article>b<br>c</article>": "b c",
        "<p>all</p>\n<p>of it</p>": "all of it",
    }
    assert_maps(spark, markup.html_synopsis, cases)


def test_navigation_signals_counts_overlapping_phrases_in_leading_text_only(spark):
    cases = {
        "ALL RELEASE NOTES": 2,
        "x" * 590 + "Native SDK": 1,
        "x" * 591 + "Native SDK": 0,
        None: 0,
    }
    assert_maps(spark, descriptions.navigation_signals, cases)


def test_sections_end_at_the_next_heading(spark):
    text = "<b>before THE change</b>:\n old\nway After the change: new What to do? What you need to do:\xa0act\n"
    cases = {
        text: ["old\nway", "new", "act"],
        "Before the change: " + "x" * 900: ["x" * 800, "", ""],
        None: [""] * 3,
    }
    assert_maps(
        spark, lambda col: F.array(*descriptions.extract_sections(col).values()), cases
    )


def test_sql_mentions_scans_full_sections_and_respects_unicode_word_boundaries(spark):
    long_text = (
        "After the change: show  Tablés éTO_CHAR What you need to do: "
        + "x " * 900
        + "to_date to_date TO_DATE"
    )
    many_mentions = "After the change: " + " ".join(f"GRANT r{i}" for i in range(7))
    cases = {
        long_text: ["to_date", "TO_DATE", "show  Tablés"],
        many_mentions: [f"GRANT r{i}" for i in range(5)],
    }
    assert_maps(spark, descriptions.sql_mentions, cases)


def test_code_examples_follow_format_precedence_and_always_include_callouts(spark):
    fenced = "```sql\n  no keyword needed \n```\n```short```\n"
    copy_code = (
        "Copy code\nselect 1 from copied\nand more\nCopy code\njust some prose here\n\n"
    )
    indented = "text\n    SELECT a\n\t  FROM indented\ntext\n"
    callout = ":::TIP title\n drop t \n:::\n:::note\nno code\n:::"
    cases = {
        fenced + copy_code + indented + callout: ["no keyword needed", "drop t"],
        "```short```\n" + copy_code + indented: ["select 1 from copied\nand more"],
        indented: ["SELECT a\n  FROM indented"],
        "": [],
        None: [],
    }
    assert_maps(spark, descriptions.code_examples, cases)


def test_code_examples_are_deduplicated_by_prefix_and_limited_to_eight(spark):
    blocks = [
        "x" * 80 + "1",
        "x" * 80 + "2",
        *(f"example number {i}" for i in range(12)),
    ]
    text = "".join(f"```\n{block}```" for block in blocks)
    assert_maps(spark, descriptions.code_examples, {text: [blocks[0], *blocks[2:9]]})


def test_long_indented_block_does_not_cause_stack_overflow(spark):
    cases = {"    SELECT 1\n" * 30_000: ["\n".join(["SELECT 1"] * 30_000)]}
    assert_maps(spark, descriptions.code_examples, cases)


def test_reply_fields(spark):
    # These model responses are synthetic.
    cases = {
        " ```text\n action : a: b\nno colon\r:\x85ACTION:last\xa0```  ": [
            ("", ""),
            ("ACTION", "last"),
        ],
        "key: ```kept``` here": [("KEY", "```kept``` here")],
        "nothing": [],
        None: None,
    }
    assert_maps(spark, reply_fields, cases)
    assert_maps(spark, without_fences, {"```sql\nSELECT 1\n```\n": "SELECT 1"})
