"""PII kind definitions: candidate patterns, validators, gazetteers and context keywords."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.llm.arrays import total

NEVER_MATCH_PATTERN = "(?!)"

# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alice|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily"
    "|Emma|Francisco|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan"
    "|Julia|Klaus|Laura|Linda|Lucía|Manuel|Maria|María|Marie|Mary|Michael|Michel|Monika|Nathalie"
    "|Patricia|Paul|Peter|Philippe|Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas"
    "|Ursula|William|Wolfgang"
)
FAMILY_NAMES = (
    "Becker|Bernard|Brown|Davis|Dubois|Durand|Fernández|Fischer|Garcia|García|González|Johnson"
    "|Jones|López|Martin|Martínez|Meyer|Miller|Moreau|Müller|Pérez|Petit|Rodríguez|Sánchez"
    "|Schmidt|Schneider|Smith|Taylor|Wagner|Weber|Williams|Wilson"
)
EMAIL_PROVIDER_PATTERN = (
    r"(?i)\b(?:aol|gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\b"
)
EMAIL_CONTEXT_PATTERN = "contact|courriel|correo|e-?mail|kontakt|write to"
PHONE_CONTEXT_PATTERN = (
    "call|cell|fax|mobile|phone|t[eé]l|telefon|teléfono|t[eé]l[eé]phone"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidates, and ``marker`` is a cheaper prefilter that all of them match.
    ``is_valid`` validates a value's format, ``gazetteer`` matches values containing a known term,
    and ``cues`` matches preceding context keywords. If ``is_base`` is set, valid candidates bypass
    the classifier.
    """

    name: str
    marker: str
    pattern: str
    is_valid: Callable[[Column], Column]
    gazetteer: str
    cues: str
    is_base: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _make_abstaining_validator(pattern: str) -> Callable[[Column], Column]:
    """Build a validator that returns true if ``pattern`` matches and null (abstain) otherwise."""
    return lambda value: F.when(value.rlike(pattern), True)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    luhn_sum = total(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight)
    )
    return F.when(
        _make_digit_count_validator(12, 19)(value), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


# Quantifiers are possessive and matches are anchored to the start of a character run. This gives the
# same matches as the plain patterns, but in linear time and without a stack overflow on long runs.
KINDS = (
    PiiKind(
        "email",
        marker="@",
        pattern=r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=_make_regex_validator("@"),
        gazetteer=EMAIL_PROVIDER_PATTERN,
        cues=EMAIL_CONTEXT_PATTERN,
        is_base=True,
    ),
    PiiKind(
        "ip",
        marker="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=_is_ip,
        gazetteer=NEVER_MATCH_PATTERN,
        cues="address|client|host|ip|login",
        is_base=True,
    ),
    PiiKind(
        "card",
        marker="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){11,}+",
        is_valid=_is_card,
        gazetteer=r"^(?:4|5[1-5]|3[47]|6011)",
        cues="amex|card|carte|kreditkarte|mastercard|tarjeta|visa",
        is_base=True,
    ),
    PiiKind(
        "phone",
        marker="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_make_digit_count_validator(9, 15),
        gazetteer=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|9[18])\b",
        cues=PHONE_CONTEXT_PATTERN,
        is_base=True,
    ),
    PiiKind(
        "localphone",
        marker="[0-9]",
        pattern=r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|\b0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}\b",
        is_valid=lambda value: F.when(
            ~_make_digit_count_validator(9, 12)(value), False
        ),
        gazetteer=r"^\([2-9][0-9]{2}\)|^[2-9][0-9]{2}-[2-9][0-9]{2}-",
        cues=PHONE_CONTEXT_PATTERN,
    ),
    PiiKind(
        "ssn",
        marker="[0-9]",
        pattern=r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        is_valid=_make_regex_validator(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
        gazetteer=NEVER_MATCH_PATTERN,
        cues="social security|ssn",
    ),
    PiiKind(
        "iban",
        marker="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_valid=_is_iban,
        gazetteer=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="account|compte|cuenta|iban|konto",
    ),
    PiiKind(
        "birthdate",
        marker="[0-9]",
        pattern=r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        is_valid=lambda value: F.when(~value.rlike(r"\b(?:19|20)[0-9]{2}\b"), False),
        gazetteer=NEVER_MATCH_PATTERN,
        cues="birth|birthday|born|dob|geboren|nacid[ao]|née? le",
    ),
    PiiKind(
        "address",
        marker="[0-9]",
        pattern=r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        is_valid=_make_abstaining_validator(NEVER_MATCH_PATTERN),
        gazetteer=r" (?:Avenue|Boulevard|Drive|Lane|Road|Street)\b",
        cues="address|lives at|ship to",
    ),
    PiiKind(
        "spelledemail",
        marker=r"[\[(]at[\])]",
        pattern=r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        is_valid=_make_regex_validator(r"[A-Za-z]{2}$"),
        gazetteer=EMAIL_PROVIDER_PATTERN,
        cues=EMAIL_CONTEXT_PATTERN,
    ),
    PiiKind(
        "person",
        marker="",
        pattern=r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+",
        is_valid=_make_abstaining_validator(rf"\b(?:{GIVEN_NAMES}) "),
        gazetteer=rf" (?:{FAMILY_NAMES})(?!\p{{L}})",
        cues=r"(?:dear|dr|frau|herr|madame|monsieur|mrs?|ms|name is|prof|señora?)(?=\W*$)",
    ),
)
