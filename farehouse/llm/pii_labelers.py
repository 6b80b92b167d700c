"""PII candidate extraction and the weak labelers that vote on each candidate.

There are three labeler families: regex labelers validate a candidate's format, gazetteers look up its parts in lists,
and context labelers inspect the surrounding text. Each votes ``FOR`` or ``AGAINST``, or abstains.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

FOR, ABSTAIN, AGAINST = 1, 0, -1

# Well-formed candidates of these kinds are always reported.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "card_among_digits",
    "local_phone",
    "ssn",
    "iban",
    "secret",
    "name",
)

_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"

# For each kind: a cheap prefilter regex, and a pattern whose capture group is the candidate. All run in linear time:
# the email pattern consumes a word even if no address follows, to avoid retrying from the next character.
CANDIDATE_PATTERNS = {
    kind: (prefilter, re.compile(pattern))
    for kind, prefilter, pattern in [
        (
            "email",
            "@",
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        ),
        ("ip", "[0-9]", r"([0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3})"),
        ("card", "[0-9]", r"([0-9](?:[ -]?[0-9]){12,}+)"),
        ("phone", "[0-9]", r"(\+[0-9][ ().0-9-]+[0-9])"),
        (
            "card_among_digits",
            "[0-9]",
            r"([0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{12}|(?:[ -][0-9]{4}){3}))(?![0-9])",
        ),
        (
            "local_phone",
            "[0-9]",
            r"((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})",
        ),
        ("ssn", "[0-9]", r"([0-9]{3}-[0-9]{2}-[0-9]{4})"),
        ("iban", "[0-9]", r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)"),
        (
            "secret",
            "[0-9]",
            r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?![0-9_-]++(?![A-Za-z]))([A-Za-z0-9_-]{20,})",
        ),
        (
            "name",
            f"{_UPPER}{_LOWER}+ {_UPPER}{_LOWER}",
            f"(?=({_UPPER}{_LOWER}++ {_UPPER}{_LOWER}++))",
        ),
    ]
}

# Gazetteers: common given names and surnames, words found in place and organisation names, and well-known prefixes.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emma francisco hans
    isabel james javier jean jennifer john jose juan julia klaus laura linda luis manuel maria marie mary michael michel
    monika nathalie nicolas patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález hoffmann johnson jones
    laurent leroy lópez martin martínez meyer miller moreau müller petit pérez rodríguez schmidt schneider smith sánchez
    taylor wagner weber williams wilson""".split()
)
NON_PERSON_WORDS = frozenset(
    """airport avenue bank city college company foundation general hospital hotel institute lake license museum national
    new park public river road saint san school software street the united university""".split()
)
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo".split()
)
ROLE_MAILBOXES = frozenset(
    "abuse admin contact hello help info no-reply noreply postmaster sales support".split()
)
PRIVATE_IP_PREFIXES = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
CARD_ISSUER_PREFIXES = ("2", "3", "4", "5", "6")
IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FI",
    "FR",
    "GB",
    "IE",
    "IT",
    "LU",
    "NL",
    "NO",
    "PL",
    "PT",
    "SE",
)
API_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
TOLL_FREE_CODES = ("800", "833", "844", "855", "866", "877", "888")

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number or code.
_CARD_KEYWORDS = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_KEYWORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
CONTEXT_KEYWORDS = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": "contact correo courriel email mail write",
        "ip": "address client host ip login",
        "card": _CARD_KEYWORDS,
        "card_among_digits": _CARD_KEYWORDS,
        "phone": _PHONE_KEYWORDS,
        "local_phone": _PHONE_KEYWORDS,
        "ssn": "security social ssn taxpayer",
        "iban": "account compte cuenta iban konto",
        "secret": "apikey auth bearer credential key passwd password secret token",
        "name": "author dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora signed sincerely",
    }.items()
}
NON_PII_KEYWORDS = frozenset(
    "build checksum commit hash invoice isbn order release serial sha sku tracking version".split()
)


@dataclass(frozen=True)
class Candidate:
    """A potential PII match at code point offsets ``[start, end)``, with its surrounding context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str

    @property
    def digits(self) -> str:
        return re.sub("[^0-9]", "", self.value)

    @property
    def words_before(self) -> list[str]:
        return re.findall(r"[^\W\d_]+", self.before.lower())[
            -1 if self.kind == "name" else -4 :
        ]

    @property
    def is_base(self) -> bool:
        return self.kind in BASE_KINDS and well_formed(self) == FOR


def candidates(text: str, kind: str) -> Iterator[Candidate]:
    for match in CANDIDATE_PATTERNS[kind][1].finditer(text):
        if match[1]:
            start, end = match.span(1)
            yield Candidate(
                kind,
                start,
                end,
                match[1],
                text[max(0, start - 48) : start],
                text[end : end + 2],
            )


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def _vote(in_favour: bool = False, against: bool = False) -> int:
    return AGAINST if against else FOR if in_favour else ABSTAIN


def well_formed(candidate: Candidate) -> int:
    """Vote on format validity: lengths, ranges and check digits."""
    value, digits = candidate.value, candidate.digits
    match candidate.kind:
        case "email":
            return FOR
        case "ip":
            valid = all(
                len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
                for octet in value.split(".")
            )
        case "card" | "card_among_digits":
            valid = 14 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            valid = 10 <= len(digits) <= 15
        case "local_phone":
            valid = digits[0] > "1" and digits[3] > "1"
        case "ssn":
            valid = not re.match("000|666|9|...00|.{5}0000", digits)
        case "iban":
            valid = (
                int("".join(str(int(c, 36)) for c in value[4:] + value[:4] if c != " "))
                % 97
                == 1
            )
        case "secret":
            # Plain hexadecimal is just as likely to be a checksum, so its format is not evidence of a secret.
            looks_random = len(
                re.findall("[0-9][A-Za-z]", value)
            ) >= 3 and not re.fullmatch("[0-9A-Fa-f]+", value)
            return _vote(looks_random, against=len(re.findall("[_-]", value)) > 3)
        case _:
            return ABSTAIN
    return FOR if valid else AGAINST


def placeholder(candidate: Candidate) -> int:
    """Vote against placeholder values: a repeated character or word, or sequential digits."""
    return _vote(
        against=bool(re.search(r"(\w)\1{7}|1234567|^(\w+) \2$", candidate.value[:100]))
    )


def listed_head(candidate: Candidate) -> int:
    """Vote by looking up the value's prefix in the gazetteers."""
    value = candidate.value
    match candidate.kind:
        case "email":
            mailbox = value.partition("@")[0].lower()
            return _vote(
                mailbox.partition(".")[0] in GIVEN_NAMES,
                against=mailbox in ROLE_MAILBOXES,
            )
        case "ip":
            return _vote(against=value.startswith(PRIVATE_IP_PREFIXES))
        case "card" | "card_among_digits":
            return _vote(against=not value.startswith(CARD_ISSUER_PREFIXES))
        case "local_phone":
            return _vote(against=candidate.digits.startswith(TOLL_FREE_CODES))
        case "iban":
            return _vote(against=not value.startswith(IBAN_COUNTRIES))
        case "secret":
            return _vote(value.startswith(API_KEY_PREFIXES))
        case "name":
            first_word = value.split()[0].lower()
            return _vote(
                first_word in GIVEN_NAMES,
                against=first_word in NON_PERSON_WORDS
                or first_word in CONTEXT_KEYWORDS["name"],
            )
    return ABSTAIN


def listed_tail(candidate: Candidate) -> int:
    """Vote by looking up an email's provider or a name's last word in the gazetteers."""
    if candidate.kind == "email":
        return _vote(
            candidate.value.partition("@")[2].partition(".")[0].lower()
            in MAIL_PROVIDERS
        )
    if candidate.kind == "name":
        last_word = candidate.value.split()[1].lower()
        return _vote(last_word in SURNAMES, against=last_word in NON_PERSON_WORDS)
    return ABSTAIN


def announced(candidate: Candidate) -> int:
    """Vote based on the nearest context keyword preceding the value."""
    votes = (
        _vote(word in CONTEXT_KEYWORDS[candidate.kind], word in NON_PII_KEYWORDS)
        for word in reversed(candidate.words_before)
    )
    return next(filter(None, votes), ABSTAIN)


def embedded(candidate: Candidate) -> int:
    """Vote against values embedded in a longer word, number or path."""
    adjacent_match = re.search(
        r"(?:\w|[0-9][.-]|\w/)\Z", candidate.before[-2:]
    ) or re.match(r"\w|[.-][0-9]", candidate.after)
    return _vote(against=bool(adjacent_match))


LABELER_FAMILIES: dict[str, tuple[Callable[[Candidate], int], ...]] = {
    "regex": (well_formed, placeholder),
    "gazetteer": (listed_head, listed_tail),
    "context": (announced, embedded),
}
LABELERS = tuple(labeler for family in LABELER_FAMILIES.values() for labeler in family)

# Extra classifier features that no labeler uses.
FEATURE_FUNCTIONS: tuple[Callable[[Candidate], bool], ...] = (
    lambda candidate: len(candidate.value) > 15,
    lambda candidate: len(candidate.value) > 31,
    lambda candidate: candidate.value.isalnum(),
    lambda candidate: candidate.before.endswith(('"', "'", "<", "(")),
    lambda candidate: candidate.before.rstrip("\"' ").endswith(("=", ":")),
    lambda candidate: candidate.before.rstrip(" ")[-1:] in ".!?\n",
)


def extract_features(candidate: Candidate) -> tuple[int, ...]:
    """Return the candidate's feature vector: its kind index, the labeler votes, and the extra features."""
    return KINDS.index(candidate.kind), *(
        int(feature_fn(candidate)) for feature_fn in (*LABELERS, *FEATURE_FUNCTIONS)
    )
