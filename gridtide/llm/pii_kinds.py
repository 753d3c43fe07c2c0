"""PII kind definitions: candidate patterns and the evidence for or against a match.

Patterns use possessive quantifiers and look-behinds to avoid quadratic backtracking and stack
overflows on long runs of letters or digits. These optimizations do not change what they match.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.llm.expressions import count_matches, extract_matches, total

# Gazetteers: common entries, in alphabetical order.
GIVEN_NAMES = (
    "Ahmed",
    "Alice",
    "Ana",
    "Andrew",
    "Anna",
    "Antonio",
    "Barbara",
    "Carlos",
    "Carmen",
    "Charles",
    "Daniel",
    "David",
    "Elizabeth",
    "Emily",
    "Emma",
    "Fatima",
    "Hans",
    "James",
    "Jane",
    "Jean",
    "Jennifer",
    "Jessica",
    "John",
    "José",
    "Joseph",
    "Juan",
    "Julia",
    "Karen",
    "Klaus",
    "Laura",
    "Linda",
    "Lisa",
    "Maria",
    "Marie",
    "Mary",
    "Michael",
    "Mohammed",
    "Olivia",
    "Patricia",
    "Paul",
    "Peter",
    "Pierre",
    "Priya",
    "Richard",
    "Robert",
    "Sarah",
    "Sophie",
    "Susan",
    "Thomas",
    "William",
)
SURNAMES = (
    "Anderson",
    "Bernard",
    "Brown",
    "Chen",
    "Davis",
    "Doe",
    "Dubois",
    "Fernández",
    "Fischer",
    "Garcia",
    "García",
    "González",
    "Johnson",
    "Jones",
    "Khan",
    "Kim",
    "Kumar",
    "Lee",
    "López",
    "Martin",
    "Martinez",
    "Meyer",
    "Miller",
    "Moore",
    "Müller",
    "Nguyen",
    "Patel",
    "Rodriguez",
    "Schmidt",
    "Schneider",
    "Singh",
    "Smith",
    "Taylor",
    "Wang",
    "Weber",
    "Williams",
    "Wilson",
)
STREET_TYPES = (
    "Avenue",
    "Boulevard",
    "Court",
    "Drive",
    "Lane",
    "Place",
    "Road",
    "Street",
    "Way",
)
MAIL_DOMAINS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")
CALLING_CODES = (
    "1",
    "31",
    "33",
    "34",
    "39",
    "41",
    "43",
    "44",
    "49",
    "61",
    "81",
    "86",
    "91",
)
CARD_ISSUERS = ("34", "37", "4", "5[1-5]", "6011", "65")
IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FR",
    "GB",
    "IT",
    "NL",
    "NO",
    "PL",
    "SE",
)
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xox[abp]-")
# Words indicating that a capitalised phrase names a thing or place rather than a person.
NON_PERSON_WORDS = (
    "Agreement",
    "Airport",
    "Bank",
    "City",
    "College",
    "Company",
    "Foundation",
    "Group",
    "Hospital",
    "Institute",
    "Island",
    "Licence",
    "License",
    "Museum",
    "Park",
    "Policy",
    "River",
    "School",
    "States",
    "University",
    *STREET_TYPES,
)
# Cue words that precede a non-personal identifier.
IMPERSONAL_CUES = (
    "build",
    "checksum",
    "commit",
    "digest",
    "hash",
    "invoice",
    "isbn",
    "md5",
    "order",
    "release",
    "serial",
    "sha",
    "sha1",
    "sha256",
    "sku",
    "tracking",
    "version",
)

_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class PiiKind:
    """Matching and labeling rules for one kind of PII. Patterns are Java regular expressions."""

    name: str
    # Candidate pattern. Texts must match the ``needs`` prefilter, and matches must pass ``admits``.
    pattern: str
    needs: str | None = "[0-9]"
    admits: Callable[[Column], Column] | None = None
    # Whether every candidate is PII by definition.
    is_base: bool = False
    # Labeler evidence: the typical format, a validation check, gazetteer patterns for the prefix
    # and suffix, an exclusion pattern, and preceding cue words.
    usual_form: str | None = None
    check: Callable[[Column], Column] | None = None
    known_start: str | None = None
    known_end: str | None = None
    ruled_out: str | None = None
    cue: str | None = None


def one_of(alternatives: Iterable[str]) -> str:
    """Build a non-capturing group that matches any of the alternatives."""
    return f"(?:{'|'.join(alternatives)})"


def preceding_cue_pattern(*words: str) -> str:
    """Build a regex for text ending in a cue word and up to three more words of its sentence."""
    return rf"(?i)(?<!\p{{L}}){one_of(words)}(?:[^\p{{L}}\d.\n]++\p{{L}}++){{0,3}}[^\p{{L}}\d]*+$"


def has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check whether the digit count is within the inclusive range."""
    return count_matches(value, "[0-9]").between(min_digits, max_digits)


def is_card_number(value: Column) -> Column:
    """Check whether the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    digits = F.reverse(extract_matches(value, "[0-9]")).cast("ARRAY<INT>")
    return has_digit_count_between(value, 13, 19) & (
        total(F.transform(digits, luhn_term)) % 10 == 0
    )


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, "[.]")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _passes_mod_97(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        extract_matches(rotated, r"\w"), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return remainder == 1


_PHONE_CUE_PATTERN = preceding_cue_pattern(
    "call", "cell", "fax", "mobile", "phone", "tel", "telefon", "telephone"
)

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_base=True,
        usual_form=r"^[A-Za-z][^@]*+@.+\.[A-Za-z]{2,}$",
        known_end=rf"(?i)\.{one_of(MAIL_DOMAINS)}$",
        cue=preceding_cue_pattern("contact", "e-mail", "email", "mail", "write"),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        admits=_is_ip_address,
        is_base=True,
        usual_form=r"^[1-9]\d{1,2}(?:\.(?:0|[1-9]\d{0,2})){3}$",
        cue=preceding_cue_pattern("address", "client", "host", "ip", "server"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        admits=is_card_number,
        is_base=True,
        usual_form=r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$",
        check=is_card_number,
        known_start=f"^{one_of(CARD_ISSUERS)}",
        cue=preceding_cue_pattern("amex", "card", "credit", "mastercard", "visa"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        admits=lambda value: has_digit_count_between(value, 9, 15),
        is_base=True,
        usual_form=r"^\+\d{1,3}(?:[ .-]\(?\d{1,8}\)?){2,5}$",
        known_start=rf"^\+{one_of(CALLING_CODES)}",
        cue=_PHONE_CUE_PATTERN,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+(.-])(?<![\d)] )(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{3,4}[ .-]?\d{3,4}(?![ .-]?\d)",
        usual_form=r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
        cue=_PHONE_CUE_PATTERN,
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        check=lambda value: value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        cue=preceding_cue_pattern("social security", "ssn", "taxpayer"),
    ),
    PiiKind(
        "account",
        r"(?<![\w+.-])(?<![\d)] )\d{8,24}+(?![ .-]?\d|\w)",
        admits=lambda value: ~is_card_number(value),
        ruled_out=r"^(\d)\1+$|^0?12345678",
        cue=preceding_cue_pattern(
            "account", "card", "compte", "cuenta", "konto", "passport"
        ),
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        check=_passes_mod_97,
        known_start=f"^{one_of(IBAN_COUNTRIES)}",
        cue=preceding_cue_pattern("account", "iban", "transfer"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        admits=lambda value: value.rlike("[A-Za-z]") & value.rlike("[0-9]"),
        usual_form=r"^\p{XDigit}{32,}+$|^(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d){4}",
        known_start=f"^{one_of(KEY_PREFIXES)}",
        ruled_out=r"^(?:[a-z]++[-_]){3}",
        cue=preceding_cue_pattern(
            "apikey", "bearer", "key", "passwd", "password", "secret", "token"
        ),
    ),
    PiiKind(
        "address",
        rf"(?<![\w.,-])\d{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        known_end=f" {one_of(STREET_TYPES)}$",
        cue=preceding_cue_pattern(
            "address", "deliver", "live", "lives", "resides", "ship"
        ),
    ),
    # Match the last two of several capitalised words, since the first may just start a sentence.
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?: \p{{Lu}}\.)? {_CAPITALISED_WORD_PATTERN}(?! {_CAPITALISED_WORD_PATTERN})",
        needs=None,
        known_start=f"^{one_of(GIVEN_NAMES)} ",
        known_end=f" {one_of(SURNAMES)}$",
        ruled_out=rf"^(\S++) \1$| {one_of(NON_PERSON_WORDS)}$",
        cue=r"(?<!\p{L})(?:Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sra?|[Nn]ame(?::| is))\.? $",
    ),
)
BASE_PII_KINDS = tuple(kind.name for kind in PII_KINDS if kind.is_base)
