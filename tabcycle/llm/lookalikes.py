"""Column expressions that generate surrogate values with the same PII type, script and format as the original.

Mentions are normalized to remove formatting differences, such as the spaces in a phone number. A surrogate
is generated for the normalized value and then formatted to match each mention.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.llm.corpus import let
from tabcycle.llm.entities import COUNTRY_CODE, PARTICLES, STREETS, TOKEN_PREFIXES

# A character is replaced by one from the same alphabet. Letters of any other script are replaced within their
# block of 16 code points where possible.
ALPHABETS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêíóôöúü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχ",
]
HEX_ALPHABETS = ["0123456789", "abcdef"]


class NameStyle(NamedTuple):
    """Syllables and role-specific suffixes for generating names in one script."""

    syllables: str
    female: str
    male: str
    surname: str
    female_surname: str


# Space-separated synthetic syllables and typical name suffixes.
NAME_STYLES = {
    "Latin": NameStyle(
        syllables="ba be ca co da de do fa fe ga jo ka la le li lo ma me mi mo na ne ni no pa ra re ro sa se ta te vi",
        female="lina na ra bella lia ssa nette rine",
        male="ro nio rik mon las do bert vin",
        surname="rton nson rez lman rdi wick nner ley",
        female_surname="rton nson rez lman rdi wick nner ley",
    ),
    "Cyrillic": NameStyle(
        syllables="ба бо ва ве га да до за ка ко ла ле лю ма ми на не ра ро са се та ти фе",
        female="лина на ра мила слава ся",
        male="мир слав дим рий лан н",
        surname="нов лев рин вский ков шин",
        female_surname="нова лева рина вская кова шина",
    ),
    "Greek": NameStyle(
        syllables="βα γα δη δι θε κα κο λα λε μα με μι να νι πα πε ρα σα σο τα τι φα φι χα",
        female="νία λένη ρίνα τώ λίκη",
        male="νος ρης λάς κος θέας",
        surname="πουλος δάκης νίδης λάτος",
        female_surname="πούλου δάκη νίδου λάτου",
    ),
}
_FEMALE_SURNAME = r"(?:[ая]|[ηήαά]|ο[υύ])\z"
_NUMERIC_KINDS = ("phone", "card", "ssn", "iban")
# Prefixes that reveal only the country or token type, and are left unchanged.
_PRESERVED_PREFIXES = {"phone": COUNTRY_CODE, "secret": TOKEN_PREFIXES}
# The non-identifying part of an address word: a street type, street suffix or particle.
_STREET_WORD = rf"(?:\A(?:{STREETS['en']}|{STREETS['fr']}|{STREETS['es']}|{PARTICLES})|{STREETS['de']})\z"


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    key_bytes = key.encode()
    padded_key = (
        sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _draw(seed: Column, index: Column, upper_bound: Column) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`), determined by `seed` and `index`."""
    return (
        F.conv(F.sha2(F.concat_ws(":", seed, index), 256).substr(1, 12), 16, 10).cast(
            "long"
        )
        % upper_bound
    ).cast("int")


def _char_at(text: Column, index: Column) -> Column:
    return text.substr(index + 1, F.lit(1))


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _scramble(
    text: Column, seed: Column, alphabets: Sequence[str] = ALPHABETS
) -> Column:
    """Replace letters and digits pseudorandomly, preserving alphabet, case and punctuation."""
    cased_alphabets = constant(
        [*alphabets, *map(str.upper, alphabets)], "array<string>"
    )

    def replace_char(character: Column, index: Column) -> Column:
        code_point = (
            F.floor(F.ascii(character) / 16) * 16 + _draw(seed, index, F.lit(16))
        ).cast("int")
        candidate = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        fallback = F.when(
            character.rlike(r"\p{L}"),
            F.regexp_substr(F.concat(candidate, character), F.lit(r"\p{L}")),
        )
        alphabet = F.get(
            F.filter(cased_alphabets, lambda letters: letters.contains(character)), 0
        )
        replacement = let(
            alphabet,
            lambda letters: _char_at(letters, _draw(seed, index, F.length(letters))),
        )
        return F.when(character != "", F.coalesce(replacement, fallback, character))

    return _map_characters(text, replace_char)


def _luhn_remainder(digits: Column) -> Column:
    doubled = _map_characters(
        F.reverse(digits),
        lambda digit, index: F.when(
            index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        F.aggregate(
            F.split(doubled, ""),
            F.lit(0),
            lambda total, digit: total + digit.cast("int"),
        )
        % 10
    )


def _generate_card_number(number: Column, scrambled: Column) -> Column:
    """Generate a card number with the same network digit. It passes the Luhn check if and only if the original does."""
    body = F.concat(
        F.left(number, F.lit(1)), scrambled.substr(F.lit(2), F.length(scrambled) - 2)
    )
    check_digit = F.pmod(
        _luhn_remainder(number) - _luhn_remainder(F.concat(body, F.lit("0"))), 10
    )
    return F.concat(body, check_digit.cast("string"))


def _generate_iban(iban: Column, scrambled: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.left(iban, F.lit(2))
    bban = F.substr(scrambled, F.lit(5))
    check_digits = 98 - F.aggregate(
        F.split(F.concat(bban, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), bban)


def _generate_ipv4(address: Column, seed: Column, extra_length: Column) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count unless `extra_length` is positive."""

    def generate_octet(original: Column, index: Column) -> Column:
        n_digits = F.when(extra_length > 0, 0).otherwise(F.length(original))
        min_value = F.get(F.lit([0, 1, 10, 100]), n_digits)
        n_values = F.get(F.lit([256, 9, 90, 155]), n_digits)
        return (min_value + _draw(seed, index, n_values)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_address(address: Column, scrambled: Column) -> Column:
    """Generate an address with the same street type and a house number without a leading zero."""

    def restore_street_type(original: Column, replacement: Column) -> Column:
        preserved = F.regexp_extract(original, _STREET_WORD, 0)
        return F.concat(
            F.left(replacement, F.length(replacement) - F.length(preserved)), preserved
        )

    words = F.zip_with(
        F.split(address, " "), F.split(scrambled, " "), restore_street_type
    )
    return F.regexp_replace(F.array_join(words, " "), r"(?<!\d)0", "1")


def _generate_name(
    word: Column, role: Column, seed: Column, extra_length: Column
) -> Column:
    """Generate a name in the same script, with a suffix of the same gender."""

    def sample_choice(choices: Column, index: Column) -> Column:
        return let(
            F.split(choices, " "),
            lambda parts: F.get(parts, _draw(seed, index, F.size(parts))),
        )

    script = F.coalesce(
        *[F.when(word.rlike(rf"\p{{Is{name}}}"), name) for name in NAME_STYLES],
        F.lit("Latin"),
    )
    styles = {
        name: {**style._asdict(), "neutral": style.surname}
        for name, style in NAME_STYLES.items()
    }
    style = F.try_element_at(
        constant(styles, "map<string, map<string, string>>"), script
    )
    suffix_key = F.when(
        (role == "surname") & word.rlike(_FEMALE_SURNAME), "female_surname"
    ).otherwise(role)
    syllables = F.transform(
        F.sequence(F.lit(1), 2 + extra_length),
        lambda index: sample_choice(style["syllables"], index),
    )
    generated = F.concat(
        F.array_join(syllables, ""),
        sample_choice(F.try_element_at(style, suffix_key), F.lit(0)),
    )
    is_known_script = word.rlike("|".join(rf"\p{{Is{name}}}" for name in NAME_STYLES))
    return F.initcap(
        F.when(is_known_script, generated).otherwise(
            _scramble(F.repeat(word, 1 + extra_length), seed)
        )
    )


def _extract_preserved_prefix(mention: Column, pii_type: Column) -> Column:
    prefixes = [
        F.when(pii_type == name, F.regexp_extract(mention, f"^(?:{p})", 0))
        for name, p in _PRESERVED_PREFIXES.items()
    ]
    return F.coalesce(*prefixes, F.lit(""))


def _strip_preserved_prefix(mention: Column, pii_type: Column) -> Column:
    return F.substr(mention, F.length(_extract_preserved_prefix(mention, pii_type)) + 1)


def normalize_mention(mention: Column, pii_type: Column) -> Column:
    """Return the normalized value shared by all mentions of the same entity."""
    body = _strip_preserved_prefix(mention, pii_type)
    return (
        F.when(pii_type.isin(*_NUMERIC_KINDS), F.regexp_replace(body, "[^0-9A-Z]", ""))
        .when(pii_type.isin("secret", "address"), body)
        .otherwise(F.lower(body))
    )


def generate_surrogate(
    normalized: Column,
    pii_type: Column,
    role: Column,
    seed: Column,
    extra_length: Column,
) -> Column:
    """Generate a normalized surrogate of the same PII type, deterministically from the seed.

    An `extra_length` of 0 preserves the format. Each increment adds a digit or a syllable, for
    formats whose value space is too small to avoid collisions.
    """
    padding_pattern = F.when(pii_type == "address", r"(?<!\d)(?=\d)").otherwise(r"\A")
    padded = F.regexp_replace(
        normalized, padding_pattern, F.repeat(F.lit("0"), extra_length)
    )
    is_hex = normalized.rlike(r"\A[0-9A-Fa-f:]+\z")
    scrambled = F.when(is_hex, _scramble(padded, seed, HEX_ALPHABETS)).otherwise(
        _scramble(padded, seed)
    )
    tld_pattern = r"\.[^.]+\z"

    def generate_by_type(scrambled: Column) -> Column:
        email = F.concat(
            F.regexp_replace(scrambled, tld_pattern, ""),
            F.regexp_extract(normalized, tld_pattern, 0),
        )
        return (
            F.when(
                pii_type == "name", _generate_name(normalized, role, seed, extra_length)
            )
            .when(pii_type == "ipv4", _generate_ipv4(normalized, seed, extra_length))
            .when(pii_type == "card", _generate_card_number(normalized, scrambled))
            .when(pii_type == "iban", _generate_iban(normalized, scrambled))
            .when(pii_type == "address", _generate_address(normalized, scrambled))
            .when(pii_type == "email", F.lower(email))
            .otherwise(scrambled)
        )

    return let(scrambled, generate_by_type)


def apply_mention_format(
    mention: Column, pii_type: Column, surrogate: Column
) -> Column:
    """Apply a mention's prefix, separators and case to a normalized surrogate."""

    def apply_separators(body: Column) -> Column:
        def replace_char(character: Column, index: Column) -> Column:
            position = F.regexp_count(F.left(body, index), F.lit("[0-9A-Z]"))
            return F.when(
                character.rlike("[0-9A-Z]"), _char_at(surrogate, position)
            ).otherwise(character)

        return F.concat(
            _map_characters(body, replace_char),
            F.substr(surrogate, F.regexp_count(body, F.lit("[0-9A-Z]")) + 1),
        )

    is_uppercase = pii_type.isin("email", "ipv6", "mac") & (mention == F.upper(mention))
    formatted = F.when(
        pii_type.isin(*_NUMERIC_KINDS),
        let(_strip_preserved_prefix(mention, pii_type), apply_separators),
    ).when(is_uppercase, F.upper(surrogate))
    return F.concat(
        _extract_preserved_prefix(mention, pii_type), formatted.otherwise(surrogate)
    )
