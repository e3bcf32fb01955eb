"""Helpers for generating small test corpora. All text is synthetic."""

from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "doc",
    "spot",
    "value",
    "start",
    "kept",
    "n_words",
    "removed",
    "_salt",
)

SYLLABLES = "ba be bi ko ku la le mi mo na ne ra ri so su ta te vi vo ze".split()
FUNCTION_WORDS = "the of and to a in is that".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "Two Words",
    "ÄÖÜ İstanbul ΟΔΟΣ straße é \U0001f600 中文 nbsp em\x85next\x1cfile\x00nul",
    "x" * 20_000,
)


def generate_sentence(rng: Random, n_words: int) -> str:
    """Generate `n_words` random words, about a third of which are function words."""

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def generate_prose(rng: Random, n_lines: int = 3) -> str:
    """Generate `n_lines` lines of clean text."""
    return "\n".join(
        generate_sentence(rng, rng.randint(15, 40)).capitalize() + "."
        for _ in range(n_lines)
    )


def replace_random_words(rng: Random, text: str, n_replacements: int) -> str:
    """Replace up to `n_replacements` randomly chosen words in `text`."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(n_replacements, len(words))):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_document_rows(
    texts, source: str | None = "web", first: int = 0
) -> list[tuple]:
    """Build one `DOCUMENTS_SCHEMA` row per text, with ids starting at `first`."""
    return [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text in enumerate(texts, first)
    ]


def make_edge_case_rows(rng: Random, first: int) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate rows and ids, and null ids."""
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, generate_prose(rng, 1_500)], first=first
    )
    duplicate_text = generate_prose(rng)
    next_id = first + len(rows)
    return [
        *rows,
        *[(next_id, duplicate_text, None, None, None)] * 2,
        *[(next_id + 1, generate_prose(rng), "en", None, 1) for _ in range(2)],
        (None, generate_prose(rng), None, "web", None),
        (None, None, None, None, None),
    ]


def sort_rows(rows) -> list:
    """Return rows as tuples in a null-safe sort order, for comparison."""
    return sorted(map(tuple, rows), key=repr)
