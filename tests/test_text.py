"""Channel ids, handles, titles and comment texts in these tests are made up for the tests."""
from chorus.functions.text import WHITESPACE, char_length, clean_text, word_count


def _clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(clean_text("t")).collect()]


def test_whitespace_set_matches_python_strip():
    expected = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
    assert WHITESPACE == expected


def test_clean_text_cases(spark):
    values = [None, "", " \n\t", "a\n\nb", "a\r\nb", "\ta\t", " a　", "​", "\U0001f600",
              "  keep  inner   spaces  ", " x "]
    assert _clean(spark, values) == ["", "", "", "a  b", "a\r b", "a", "a", "​", "\U0001f600",
                                     "keep  inner   spaces", "x"]


def test_clean_text_matches_python_rule_and_is_idempotent(spark):
    samples = ["\x1c\x1dword\x85", "  mixed\nlines ", "　　", "tab\tinside", "x "]
    got = _clean(spark, samples)
    assert got == [s.replace("\n", " ").strip() for s in samples]
    assert _clean(spark, got) == got


def test_lengths_and_words(spark):
    df = spark.createDataFrame([("a  b\tc　d",), ("\U0001f600 x",), ("",)], "t string")
    rows = df.select(char_length("t"), word_count("t")).collect()
    assert [tuple(r) for r in rows] == [(8, 4), (3, 2), (0, 0)]


INPUT_CASES = [
    (" UCabcdefgh ", "UCabcdefgh", None),
    ("UCshort", None, "UCshort"),
    ("UCLAfootball", "UCLAfootball", None),
    ("https://www.youtube.com/channel/UCabc/videos?x=1", "UCabc", None),
    ("https://www.youtube.com/channel/UCabc#t", "UCabc#t", None),
    ("https://www.youtube.com/channel/", None, ""),
    ("https://www.youtube.com/@demo", None, "demo"),
    ("https://www.youtube.com/@demo/videos", None, "demo/videos"),
    ("https://www.youtube.com/c/demo", None, "demo"),
    ("https://www.youtube.com/c/demo/", None, ""),
    ("https://youtu.be/abc", None, "https://youtu.be/abc"),
    ("@demo", None, "demo"),
    ("@@demo", None, "@demo"),
    ("\t@Demo\n", None, "Demo"),
    ("", None, ""),
    (None, None, None),
]
