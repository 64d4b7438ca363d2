"""Heuristic labeling functions that vote on a candidate: 1 for PII, -1 against, 0 to abstain."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.llm.pii.candidates import extract_digits, passes_luhn

# Common person names in English, German, French and Spanish.
GIVEN_NAMES = """alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel
    david elizabeth emily emma hans isabel james jane javier jean jennifer john jose josé juan julia
    klaus laura linda lucía lukas manuel maria marie mary maría michael michel nathalie nicolas
    patricia paul peter petra pierre richard robert sabine sarah sophie stefan susan thomas ursula
    william""".split()
FAMILY_NAMES = (
    """anderson becker bernard brown davis doe dubois dupont durand fernández fischer
    garcia garcía gonzález hoffmann johnson jones lefebvre leroy lópez martin martínez meyer miller
    moreau müller pérez rodríguez schmidt schneider smith sánchez taylor wagner weber williams
    wilson""".split()
)
# Words indicating that a name refers to a place or an organization.
PLACE_WORDS = (
    """airport avenue bank bridge city college company corp county hall hospital inc
    institute island lake ltd museum new north park river road saint san school south square street
    united university""".split()
)
MAIL_DOMAINS = "com de edu es eu fr gov info io net org uk".split()
# Card issuer prefixes and the access key prefixes of well-known services.
CARD_PREFIXES = "2[2-7]|3[04-9]|4|5[0-8]|6"
KEY_PREFIXES = (
    r"A[KS]IA[A-Z0-9]{16}\b|AIza|gh[opsu]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abp]-"
)

# Standard value formats, by PII kind.
FORMATS = {
    "email": r"(?i)@|[(\[]dot[)\]]",
    "ip": r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$",
    "phone": r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "secret": r"^(?=.*[0-9])(?=.*[a-z][A-Z])(?=.*[A-Z]{2})[\w-]{24,}$",
}
# Context keywords that precede PII, by kind, and keywords that precede non-PII numbers.
CUES = {
    "email": "e-?mail|mail|contact|write to",
    "ip": "ip|address|client|host",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|mobile|cell|fax|call|telefon|téléphone|teléfono",
    "iban": "iban|account|konto|compte|cuenta",
    "national_id": "ssn|social security",
    "name": "mr|mrs|ms|miss|dr|prof|dear|name|signed|herr|frau|madame|monsieur|señor|señora",
}
SECRET_CUES = "password|passwd|pwd|passphrase|secret|token|api[ _-]?key|access[ _-]?key"
NON_PII_CUES = (
    "order|invoice|isbn|serial|tracking|version|build|commit|checksum|sha[0-9]*|md5|ref"
)

_FILLERS = r"(\W+(number|no|nr|id|is|me|us|at|on))*\W{0,4}$"
_DATE_OR_AMOUNT = (
    r"^([0-9]{4}[./-][0-9]{2}[./-][0-9]{2}\b|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4}\b"
    r"|[12][0-9]{3}[/-][12][0-9]{3}$|\+?[1-9][0-9]{0,2}([ .][0-9]{3})+$)"
)
_PLACEHOLDER = r"(?i)^(.)(\1|[ -])*+$|xxxx|\*\*\*\*|your[_-]|changeme"


def labeler_votes(candidate: Column) -> dict[str, Column]:
    """Return each labeler's vote expression, keyed by labeler name."""
    kind = candidate["kind"]
    value = candidate["value"]
    context = candidate["before"]

    def match_by_kind(text: Column, patterns: Mapping[str, str]) -> Column:
        return F.coalesce(
            *[F.when(kind == name, text.rlike(p)) for name, p in patterns.items()]
        )

    def in_gazetteer(target_kind: str, template: str, entries: list[str]) -> Column:
        return (kind == target_kind) & value.rlike(
            "(?iu)" + template.format("|".join(entries))
        )

    cues = {name: rf"(?iu)\b({words}){_FILLERS}" for name, words in CUES.items()}
    cues["secret"] = rf"""(?i)(({SECRET_CUES})["']? ?[=:]|\bbearer) ?["']?$"""
    checksum_ok = F.when(kind == "card", passes_luhn(value)).when(
        kind == "iban", _passes_mod_97(value)
    )
    return {
        "regex: customary format": _vote(match_by_kind(value, FORMATS)),
        "regex: check digits": F.coalesce(checksum_ok.cast("int") * 2 - 1, F.lit(0)),
        "regex: date or amount": -_vote(
            kind.isin("card", "phone") & value.rlike(_DATE_OR_AMOUNT)
        ),
        "regex: placeholder": -_vote(value.rlike(_PLACEHOLDER)),
        "gazetteer: given name": _vote(in_gazetteer("name", "^({}) ", GIVEN_NAMES)),
        "gazetteer: family name": _vote(
            in_gazetteer("name", "[ -]({})$", FAMILY_NAMES)
        ),
        "gazetteer: place": -_vote(in_gazetteer("name", r"\b({})\b", PLACE_WORDS)),
        "gazetteer: mail domain": _vote(
            in_gazetteer("email", r"\W({})$", MAIL_DOMAINS)
        ),
        "gazetteer: key prefix": _vote(
            (kind == "secret") & value.rlike(f"^({KEY_PREFIXES})")
        ),
        "gazetteer: no issuer": -_vote(
            (kind == "card") & ~value.rlike(f"^({CARD_PREFIXES})")
        ),
        "context: cue": _vote(match_by_kind(context, cues)),
        "context: harmless cue": -_vote(
            context.rlike(rf"(?i)\b({NON_PII_CUES}){_FILLERS}")
        ),
    }


def shape_features(candidate: Column) -> list[Column]:
    """Return a candidate's binary shape features, which no labeler votes on."""
    value = candidate["value"]
    context = candidate["before"]
    conditions = [
        F.length(value) >= 16,
        F.length(extract_digits(value)) * 2 > F.length(value),
        value.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]"),
        value.rlike("[ ()-]"),
        context.rlike("""[=:] ?["']?$"""),
    ]
    return [_vote(condition) for condition in conditions]


def _vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _passes_mod_97(value: Column) -> Column:
    """Return whether the value passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
