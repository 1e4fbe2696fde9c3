"""The kinds of personal data: how candidates are found, and what each labeller looks at."""

from __future__ import annotations

from dataclasses import dataclass

from funnelfit.functions.sql import literal, is_in
from funnelfit.llm.label_model import vote
from funnelfit.llm.spans import let

LABELLERS = ("layout", "validity", "gazetteer", "context")

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Andrew Anna Barbara Charles Daniel David Elizabeth Emily Emma George James Jane Jennifer
    Jessica John Joseph Laura Linda Mary Matthew Michael Olivia Patricia Paul Peter Richard Robert
    Sarah Susan Thomas William Andreas Hans Jürgen Klaus Monika Sabine Stefan Ursula Wolfgang
    Camille François Isabelle Jacques Jean Marie Michel Nathalie Philippe Pierre Sophie
    Antonio Carlos Carmen Francisco Javier José Juan Lucía Manuel Maria María Miguel
""".split()
# Trailing words that indicate a place, organisation or other non-person name.
NON_PERSON_WORDS = """
    Airport Avenue Bank Center City College Company Foundation Group Hospital Hotel Institute
    Library License Museum Park Road School Square Station Street University
""".split()
# Personal email providers, and role-based mailboxes that do not identify a person.
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
ROLE_MAILBOXES = (
    "admin contact help info no-reply noreply sales support webmaster".split()
)
STREET_WORDS = "Ave Avenue Boulevard Court Drive Lane Rd Road Street Way".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
# Context words indicating that the following number or name is not PII.
NEGATIVE_CUES = (
    "build invoice isbn model order part release serial sku tracking version"
)

_HAS_DIGIT = "has_digit"
_DIGITS = "regexp_replace(m.found, '[^0-9]', '')"


@dataclass(frozen=True)
class PersonalDataKind:
    """A PII type: a Java regex for candidates, and SQL predicates that label each match ``m``.

    If ``certain`` is set, valid matches are always reported and invalid ones never are.
    ``needs`` is a cheap prefilter (a predicate on ``text``, or ``has_digit``) that must hold for
    any match to be possible.
    """

    name: str
    pattern: str
    cues: str
    needs: str = _HAS_DIGIT
    layout: str = "false"
    valid: str = "NULL"
    known: str = "false"
    known_impersonal: str = "false"
    certain: bool = False

    @property
    def votes(self) -> dict[str, str]:
        """The SQL vote expression for each labelling function in ``LABELLERS``."""
        is_valid = f"boolean({self.valid})"
        vote_exprs = (
            vote(self.layout),
            vote("true") if self.certain else vote(is_valid, f"NOT {is_valid}"),
            vote(self.known, self.known_impersonal),
            vote(_preceded_by_cue(self.cues), _preceded_by_cue(NEGATIVE_CUES)),
        )
        return dict(zip(LABELLERS, vote_exprs))


def _preceded_by_cue(cues: str) -> str:
    """Build a SQL predicate that checks for a cue in the three words before the match."""
    pattern = rf"(?iu)\b(?:{'|'.join(cues.split())})\b(?:\W++\w++){{0,2}}\W*+$"
    return f"m.before RLIKE {literal(pattern)}"


def _matches_pattern(pattern: str) -> str:
    return f"m.found RLIKE {literal(pattern)}"


def _capture_group_in(pattern: str, words: list[str]) -> str:
    return is_in(f"regexp_extract(m.found, {literal(pattern)}, 1)", words)


def _is_card_number() -> str:
    """Build a SQL predicate that checks for 12 to 19 digits with a valid Luhn checksum."""
    weighted_digit = (
        "IF(place % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) DIV 5)"
    )
    terms = f"transform(split(reverse(digits), ''), (digit, place) -> {weighted_digit})"
    passes_luhn = f"aggregate({terms}, 0L, (total, term) -> total + term) % 10 = 0"
    return let(f"length(digits) BETWEEN 12 AND 19 AND {passes_luhn}", digits=_DIGITS)


def _is_iban() -> str:
    rotated_chars = (
        "split(replace(concat(substring(m.found, 5), left(m.found, 4)), ' '), '')"
    )
    mod97_step = "(rest * IF(char > '9', 100, 10) + int(conv(char, 36, 10))) % 97"
    return f"aggregate({rotated_chars}, 0, (rest, char) -> {mod97_step}) = 1"


_MAIL_CUES = "contact correo courriel email kontakt mail mailto write"
_PHONE_CUES = "call cell fax mobile móvil phone tel telefon teléfono téléphone"
_PAYMENT_CUES = (
    "account amex card carte compte cuenta iban karte konto mastercard tarjeta visa"
)
# Issuer prefixes of the major card networks.
_KNOWN_ISSUER = _matches_pattern("^(4|5[1-5]|2[2-7]|3[47]|6011|65)")
_CARD_LAYOUT = _matches_pattern(r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$")

# Lookbehinds and possessive quantifiers keep matching linear on long runs, with the same results.
BASE_KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        needs="contains(text, '@')",
        layout=_matches_pattern(r"^\w[^@]{0,63}@.*\.[A-Za-z]{2,24}$"),
        valid="true",
        known=_capture_group_in("@([a-z]*)", MAIL_PROVIDERS),
        known_impersonal=_capture_group_in("^([^@]*)", ROLE_MAILBOXES),
        certain=True,
    ),
    PersonalDataKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "address client host ip login visitor",
        layout=_matches_pattern(r"^[1-9][0-9]*+(\.(0|[1-9][0-9]*+)){3}$"),
        valid="forall(split(m.found, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
        # Private, loopback and link-local ranges.
        known_impersonal=_matches_pattern(
            r"^(0|10|127|169\.254|172\.(1[6-9]|2[0-9]|3[01])|192\.168)\."
        ),
        certain=True,
    ),
    PersonalDataKind(
        "card",
        "[0-9](?:[ -]?[0-9]){11,}+",
        _PAYMENT_CUES,
        layout=_CARD_LAYOUT,
        valid=_is_card_number(),
        known=_KNOWN_ISSUER,
        certain=True,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        layout=_matches_pattern(
            r"^\+[1-9][0-9]{0,2}( ?\([0-9]++\))?([ .-]?[0-9]++){1,6}$"
        ),
        valid=f"length({_DIGITS}) BETWEEN 9 AND 15",
        # Country calling codes.
        known=_matches_pattern(r"^\+(1|3[1-49]|4[1349]|5[2457]|6[14]|91)"),
        certain=True,
    ),
)
KINDS = (
    *BASE_KINDS,
    PersonalDataKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _PAYMENT_CUES,
        valid=_is_iban(),
        known=_capture_group_in("^(..)", IBAN_COUNTRIES),
    ),
    PersonalDataKind(
        "account",
        r"(?<![\w.])(?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){2,3})(?!\w)",
        _PAYMENT_CUES,
        layout=_CARD_LAYOUT,
        known=_KNOWN_ISSUER,
    ),
    PersonalDataKind(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _PHONE_CUES,
        layout=_matches_pattern("[.-][0-9]{4}$"),
    ),
    PersonalDataKind(
        "social_security",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "security ssn taxpayer",
        valid=_matches_pattern("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PersonalDataKind(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        "address lives resides",
        known=_capture_group_in(r" (\S++)$", STREET_WORDS),
    ),
    PersonalDataKind(
        "masked_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _MAIL_CUES,
        needs="contains(text, '[at]') OR contains(text, '(at)')",
        layout=_matches_pattern(r"\W[a-z]{2,6}$"),
    ),
    PersonalDataKind(
        "name",
        r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        "dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
        needs="true",
        known=_capture_group_in(r"^(\S++)", GIVEN_NAMES),
        known_impersonal=_capture_group_in(r" (\S++)$", NON_PERSON_WORDS),
    ),
)
