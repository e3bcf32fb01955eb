"""PII kinds, their candidate patterns, and three weak supervision labelers.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Individual labelers may be noisy.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARS = 40

# Gazetteers: common given names, surnames and street suffixes.
GIVEN_NAMES = """Ahmed Alice Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel
    David Elizabeth Emily Emma Fatima Hans Isabel James Jane Jean Jennifer John José Juan Julia
    Laura Linda Luis Maria Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Richard
    Robert Sarah Sophie Stefan Susan Thomas William"""
SURNAMES = """Bernard Brown Chen Davis Doe Dubois Fischer Garcia García Johnson Jones Khan Lopez
    López Martin Martinez Meyer Miller Müller Nguyen Patel Rodriguez Schmidt Smith Taylor Wang Weber
    Williams Wilson"""
STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)

OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}+"
SALUTATIONS = (
    "Call Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Señor Señora"
)
NUMBER_NEGATIVE_CUES = (
    "build id invoice isbn order release section serial sku tracking version"
)
PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated `words` as a whole word."""
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split()) or '(?!)'})(?!\p{{L}})"


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(pattern)


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_card_number(span: Column) -> Column:
    """Check for 16 to 19 digits that pass the Luhn checksum, which doubles every second digit."""
    reversed_digits = F.split(F.reverse(_extract_digits(span)), "")

    def compute_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    checksum = F.aggregate(
        F.transform(reversed_digits, compute_luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(span)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _looks_random(span: Column) -> Column:
    """Check for a digit followed by a letter. Return null for hex, which may be a key or a digest."""
    return F.when(~span.rlike("^[0-9a-fA-F-]+$"), span.rlike("[0-9][A-Za-z]"))


@dataclass(frozen=True)
class PiiKind:
    """Candidate extraction and labeling rules for one kind of PII.

    - `candidates` extracts non-overlapping spans, left to right, from texts that match the `clue`
      prefilter. Its backtracking is limited, so very long alphanumeric runs are safe.
    - The regex labeler votes according to `well_formed` and abstains on null. A well-formed span
      of a `certain` kind is always PII, regardless of the other votes.
    - The gazetteer labeler votes 1 if the span matches `listed`, else -1 if it matches `unlisted`.
    - The context labeler votes 1 if a word in `cues` is nearby, else -1 if a word in `doubts`
      (the negative cues) precedes the span.
    """

    name: str
    candidates: str
    well_formed: Callable[[Column], Column]
    cues: str
    doubts: str = NUMBER_NEGATIVE_CUES
    listed: str = "(?!)"
    unlisted: str = "(?!)"
    clue: str = "[0-9]"
    certain: bool = False

    def votes(self, span: Column, before: Column, after: Column) -> Column:
        """Return a struct with each labeler's vote."""
        well_formed = self.well_formed(span)
        context = F.lower(
            F.concat_ws(" ", before, F.left(after, F.lit(CONTEXT_CHARS // 2)))
        )
        conditions = [
            (well_formed, ~well_formed),
            (span.rlike(self.listed), span.rlike(self.unlisted)),
            (
                context.rlike(any_word_pattern(self.cues)),
                F.lower(before).rlike(any_word_pattern(self.doubts)),
            ),
        ]
        votes = (
            F.when(is_positive, 1).when(is_negative, -1).otherwise(0)
            for is_positive, is_negative in conditions
        )
        return F.struct(*(vote.alias(name) for name, vote in zip(LABELERS, votes)))


PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR})){EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _regex_matcher("@"),
        cues="contact email mail write",
        doubts="",
        listed=r"@(?:gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\.",
        unlisted="^(?:admin|info|no-?reply|support)@",
        clue="@",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _regex_matcher(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
        cues="address client host ip login",
        unlisted=r"^(?:0|10|127|192\.168)\.",
        certain=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        cues="card credit debit mastercard visa",
        listed="^(?:4|5[1-5]|6011).{12}",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: F.length(_extract_digits(span)).between(8, 15),
        cues=PHONE_CUES,
        listed=r"^\+(?:1|33|34|44|49)",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _regex_matcher(r"^\(?[2-9]"),
        cues=PHONE_CUES,
        unlisted=r"^\(?8(?:00|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="social ssn taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        lambda span: F.length(_extract_digits(span)) >= 12,
        cues="account bank iban konto transfer",
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        unlisted=".",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        _looks_random,
        cues="bearer key passwd password secret token",
        doubts="checksum commit digest hash http https md sha",
        listed="^(?:AKIA|ghp_|sk[-_]|xox[bp]-)",
    ),
    PiiKind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {CAPITALISED_WORD}){{2,4}}",
        lambda span: F.when(span.rlike("^(?:19|20)[0-9]{2} "), False),
        cues="address deliver lives ship",
        listed=f" .+{any_word_pattern(STREET_SUFFIXES)}",
        unlisted=".",
    ),
    PiiKind(
        "name",
        rf"(?<!\p{{L}})(?!{any_word_pattern(SALUTATIONS)}){CAPITALISED_WORD}(?: {CAPITALISED_WORD}){{1,3}}(?!\p{{L}})",
        lambda span: F.when(span.rlike(" .+ .+ "), False),
        cues=f"{SALUTATIONS.lower()} born name named patient signed",
        doubts="city company licensed project university",
        listed=any_word_pattern(f"{GIVEN_NAMES} {SURNAMES}"),
        unlisted=".",
        clue=r" \p{Lu}(?<=\p{Ll}..)",
    ),
)
