"""PII entity types: candidate patterns, validators, gazetteers and context cues.

Patterns are Java regular expressions. Their lookbehinds and possessive quantifiers don't change the
matches, but keep runtime linear and avoid stack overflows on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Gazetteers of common values in English, French, German and Spanish text.
GIVEN_NAMES = """
    ahmed alice ana andrea andreas anna antonio barbara carlos carmen charles claire daniel david
    elizabeth emily emma fatima francisco george hans james javier jean jennifer jessica john josé
    joseph juan julia laura linda lucía manuel maria marie mary michael michel mohammed nicolas
    olivia patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan
    thomas william wolfgang
"""
FAMILY_NAMES = """
    anderson bernard brown chen davis dubois durand fernández fischer garcia garcía gonzález
    johnson jones khan kim lee lópez martin martínez meyer miller moreau müller nguyen patel pérez
    rodríguez sánchez schmidt schneider singh smith taylor wagner wang weber williams wilson
"""
STREET_SUFFIXES = (
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way"
)
EMAIL_DOMAIN_WORDS = (
    "com de edu es fr gmail gov hotmail icloud net org outlook uk yahoo"
)
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
API_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ sk_live_"
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91"

# Context words indicating that the following value is a given entity type, or is not PII.
EMAIL_CUES = "contact correo courriel e-mail email mail write"
PHONE_CUES = "call cell fax mobile phone tel telefon teléfono telephone téléphone"
NAME_CUES = "contact dear dr frau hello herr hi madame monsieur mr mrs ms name prof señor señora"
IMPERSONAL_CUES = (
    "build checksum commit invoice isbn license order release serial sha sku version"
)


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{octet}\.{octet}\.{octet}\.{octet}$")


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, idx_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(idx_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, digit: acc + digit)
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 mod-97 checksum, in which each letter expands to two digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of PII.

    `pattern` finds candidates in texts that contain `needs`: a literal string or `DIGIT_PATTERN`.

    A candidate of a `base` type is reported if and only if it passes its `check`. The other patterns
    feed the labeling functions: the value's typical format (`usual_form`), a gazetteer match within
    it (`listed`) and a preceding context word (`cue`). A missing gazetteer match or cue counts as a
    negative vote only if it is named in `expects`.
    """

    name: str
    pattern: str
    needs: str
    base: bool = False
    check: Callable[[Column], Column] | None = None
    usual_form: str | None = None
    listed: str | None = None
    cue: str | None = None
    expects: str | None = None


DIGIT_PATTERN = "[0-9]"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}{1,24}+"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("at", "dot"))

ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        base=True,
        usual_form=r"^[^@]{1,64}@.{1,250}\.[A-Za-z]{2,24}$",
        listed=rf"(?i)[@.]{regex_alternation(EMAIL_DOMAIN_WORDS)}\b",
        cue=EMAIL_CUES,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=DIGIT_PATTERN,
        base=True,
        check=_is_ip,
        usual_form=r"^[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}$",
        cue="address client host ip login server",
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=DIGIT_PATTERN,
        base=True,
        check=_is_card,
        listed=rf"^{regex_alternation(CARD_PREFIXES)}.{{11}}",
        cue="amex card carte credit karte mastercard tarjeta visa",
        expects="listed",
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        base=True,
        check=_is_phone,
        usual_form=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}+\)?){2,6}$",
        listed=rf"^\+{regex_alternation(CALLING_CODES)}",
        cue=PHONE_CUES,
    ),
    EntityType(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
        needs="dot",
        listed=rf"(?i)\b{regex_alternation(EMAIL_DOMAIN_WORDS)}$",
        cue=EMAIL_CUES,
        expects="listed",
    ),
    EntityType(
        "local_phone",
        rf"{_WORD_START}(?:\([0-9]{{2,4}}\) ?|[0-9]{{3,5}}[ ./-])[0-9]{{3,4}}[ .-][0-9]{{4}}",
        needs=DIGIT_PATTERN,
        usual_form=r"^\(?(?:[2-9][0-9]{2}\D|0)",
        cue=PHONE_CUES,
    ),
    EntityType(
        "national_id",
        rf"{_WORD_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}",
        needs=DIGIT_PATTERN,
        usual_form="^(?!000|666|9)...-(?!00)..-(?!0000)",
        cue="id insurance security social ssn",
    ),
    EntityType(
        "iban",
        rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_WORD_END}",
        needs=DIGIT_PATTERN,
        check=_is_iban,
        listed=f"^{regex_alternation(IBAN_COUNTRIES)}",
        cue="account bank compte cuenta iban konto",
    ),
    EntityType(
        "birth_date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        needs=DIGIT_PATTERN,
        cue="birth birthday born dob geboren nacimiento naissance",
        expects="cue",
    ),
    EntityType(
        "address",
        rf"{_WORD_START}[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}{_WORD_END}",
        needs=DIGIT_PATTERN,
        listed=rf"(?i) \S+ {regex_alternation(STREET_SUFFIXES)}\b",
        cue="address deliver lives living resides ship",
        expects="listed",
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}}){_WORD_START}(?={_CAPITALIZED_WORD} \p{{Lu}})(?!(?iu:{regex_alternation(NAME_CUES)}) )"
        rf"{_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{1,2}}{_WORD_END}",
        needs=" ",
        listed=rf"(?iu)(?:^| ){regex_alternation(GIVEN_NAMES)} ",
        cue=NAME_CUES,
        expects="listed",
    ),
    EntityType(
        "credential",
        r"(?<!\w)(?=\w{12})(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w{12,128}+(?!\w)",
        needs=DIGIT_PATTERN,
        listed=f"^{regex_alternation(API_KEY_PREFIXES)}",
        cue="apikey bearer key passwd password pwd secret token",
    ),
)
