import pytest

# Names that operators use for columns of their own; tables may have them too.
CLASHING = ("id", "key", "digest", "start", "offset", "bucket", "stats", "doc", "distance", "component", "band", "score", "form", "h")
PROSE = "the quick brown fox jumps over the lazy dog near a quiet river bank while seven small birds sing about rain and old stones"


@pytest.fixture(scope="session")
def schema():
    return "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


@pytest.fixture(scope="session")
def odd_docs(spark, schema):
    """Made-up rows: copies, near copies, nulls everywhere, empty, blank, wordless and very long texts."""
    words = PROSE.split()
    base = " ".join(words[(k * k) % 23] + str(k % 7) for k in range(120))
    texts = [
        base, base, base.replace(" ", "  "), base + " end", None, "", " ", "\n\t\n", "one", "one two", "...!?", "12 34",
        "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich", "Привет мир, как дела?", "<|endoftext|> ▁x\x1cy z",
        " ".join(f"w{k}" for k in range(60_000)), "x" * 300_000, "A b C d E f", "a B c D e F",
    ]
    rows = [(n, t, "en" if n % 3 else None, "s" if n % 2 else None, None, *["c"] * len(CLASHING)) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark, schema):
    return spark.createDataFrame([], schema)
