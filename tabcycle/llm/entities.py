"""Column expressions for regex-based detection of personally identifiable information (PII) in text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.llm.corpus import let

# Common given names that are not also ordinary words, in Latin, Cyrillic and Greek script.
GIVEN_NAMES = {
    "female": """
        Alice Amanda Angela Anna Barbara Camille Carmen Charlotte Claire Claudia Elizabeth Emily Emma Fatima Isabel
        Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika
        Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Αικατερίνη Ελένη Μαρία Σοφία
    """.split(),
    "male": """
        Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David François George Hans
        Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas
        Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей Γιάννης Γιώργος Δημήτρης Νίκος
    """.split(),
}
# Honorifics, grouped by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Madame Mme Mlle Frau Señora Sra Srta Госпожа Κυρία".split(),
    "male": "Mr Sir Monsieur Herr Herrn Señor Sr Господин Κύριος".split(),
    "neutral": "Dr Prof".split(),
}
# Labels that precede a secret, and prefixes that identify well-known access tokens.
SECRET_LABELS = "token secret password passwd pwd apikey api_key api-key access_key secret_key private_key".split()
TOKEN_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk-|[sr]k_(?:live|test)_|eyJ"
# Street types in English, French and Spanish, German street suffixes, and particles that precede a street name.
STREETS = {
    "en": "Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd",
    "fr": "[Rr]ue|[Aa]venue|[Bb]oulevard|[Ii]mpasse|[Aa]llée",
    "es": "Calle|Avenida|Paseo",
    "de": "straße|strasse|gasse|allee|weg",
}
PARTICLES = "de|del|des|du|la|las|los"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_CAPITALIZED = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_STREET_NAME = rf"(?:(?:{PARTICLES}) ){{0,2}}{_CAPITALIZED}(?: {_CAPITALIZED})?"
# A street only matches as an address when it has a house number.
_ADDRESS = (
    rf"\d{{1,5}}+[A-Za-z]?(?: (?:{_CAPITALIZED} ){{1,3}}(?:{STREETS['en']})|,? (?:{STREETS['fr']}) {_STREET_NAME})"
    rf"|(?=\p{{Lu}})(?:(?:{STREETS['es']}) {_STREET_NAME},?|{_CAPITALIZED}(?= \d)(?<={STREETS['de']}))"
    r" \d{1,3}+[a-z]?(?![.,-]\d)"
)

# PII types that are identifiable by format alone. When patterns overlap, the first takes precedence.
PII_PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,10}\p{L}{2,}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}(?::{_HEXTET}){{7}}|[23fF][0-9A-Fa-f]{{3}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
    "mac": r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": rf"{COUNTRY_CODE}\d{{7,12}}|(?:\+1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}"
    rf"|{COUNTRY_CODE}(?:[ .()-]{{0,2}}\d){{7,12}}",
    "secret": rf"eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++|(?:{TOKEN_PREFIXES})[\w-]{{16,}}+",
}
_SECRET_LABEL_LOOKBEHIND = (
    rf"""(?<=(?i:{"|".join(SECRET_LABELS)})["']? ?[:=] ?["']?|Bearer )"""
)
# A value after a label is a secret if it is quoted, or has a digit or symbol near the start.
_LABELLED_SECRET = (
    rf"""(?<=["'])(?=[^\s"']{{6}}){_SECRET_LABEL_LOOKBEHIND}[^\s"']++"""
    rf"""|(?<![^ :=])(?=[A-Za-z]{{0,40}}+[\d_+/=@#$%!-])(?=[^\s"']{{8}}){_SECRET_LABEL_LOOKBEHIND}[^\s"',;]*[^\s"',;.]"""
)
# Reject ordinary words early: no PII pattern starts with a run of letters followed by whitespace or a comma.
_NO_PLAIN_WORD = r"(?!\p{L}*+\.?[\s,])"
_ANY_PII = f"{_NO_PLAIN_WORD}(?:{'|'.join(PII_PATTERNS.values())}|{_LABELLED_SECRET})|{_ADDRESS}"


def _build_alternation(groups: Iterable[list[str]]) -> str:
    return "(?:" + "|".join(re.escape(word) for words in groups for word in words) + ")"


_TITLE = _build_alternation(TITLES.values())
_GIVEN_NAME = _build_alternation(GIVEN_NAMES.values())
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}"
    rf"(?:(?:{_TITLE}\.? ){{1,3}}(?:{_CAPITALIZED} )?|(?:{_GIVEN_NAME} ){{1,3}})(?:\p{{Lu}}\. )?{_CAPITALIZED}{_END}"
)


def _lookup_gender(words_by_gender: dict[str, list[str]], word: Column) -> Column:
    gender_by_word = {
        entry: gender
        for gender, entries in words_by_gender.items()
        for entry in entries
    }
    return F.try_element_at(constant(gender_by_word, "map<string, string>"), word)


def _parse_name_parts(person: Column) -> Column:
    """Split a name into (`word`, `role`) structs. The role is 'surname' for the last word and a gender otherwise."""
    title_gender = F.coalesce(
        _lookup_gender(TITLES, F.regexp_extract(person, r"^\p{L}+", 0)),
        F.lit("neutral"),
    )
    words = F.regexp_extract_all(
        F.regexp_replace(person, rf"^(?:{_TITLE}\.? )+", ""), F.lit(_CAPITALIZED), 0
    )

    def build_name_part(word: Column, index: Column) -> Column:
        role = F.when(index == 0, "surname").otherwise(
            F.coalesce(_lookup_gender(GIVEN_NAMES, word), title_gender)
        )
        return F.struct(word.alias("word"), role.alias("role"))

    return F.transform(F.reverse(words), build_name_part)


def extract_names(text: Column) -> Column:
    """Return sorted, distinct (`word`, `role`) structs for names that start with a title or a known given name."""
    full_names = F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON), 0))
    return F.sort_array(
        F.array_distinct(F.flatten(F.transform(full_names, _parse_name_parts)))
    )


def build_mention_pattern(name_words: Column) -> Column:
    """Build a per-row regex that matches every PII pattern and any occurrence of `name_words`."""
    name_pattern = F.concat(
        F.lit(r"|(?=\p{Lu})(?:"), F.array_join(name_words, "|"), F.lit(")")
    )
    return F.concat_ws(
        "",
        F.lit(f"{_START}(?:{_ANY_PII}"),
        F.when(F.size(name_words) > 0, name_pattern),
        F.lit(f"){_END}"),
    )


def get_mention_role(mention: Column, names: Column) -> Column:
    """Look up a mention's role in the output of `extract_names`. Return null if the mention is not a name."""
    return let(
        mention,
        lambda word: F.get(F.filter(names, lambda name: name.word == word), 0).role,
    )


def classify_mention(mention: Column, role: Column) -> Column:
    """Return the PII type: 'name', 'address' or a `PII_PATTERNS` key. Any other mention is a labelled secret."""
    pii_type = F.when(role.isNotNull(), "name")
    for name, pattern in (PII_PATTERNS | {"address": _ADDRESS}).items():
        pii_type = pii_type.when(mention.rlike(rf"\A(?:{pattern})\z"), name)
    return pii_type.otherwise("secret")
