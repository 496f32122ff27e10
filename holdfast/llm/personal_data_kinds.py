"""Candidate patterns and labeler rules for each kind of personal data (PII).

Patterns are Java regular expressions. They use possessive quantifiers and start only at the boundary
of a character run, which gives the same matches as the naive forms in linear time and without recursion.
"""

from dataclasses import dataclass

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_CHECK_SQL = f"""aggregate(
    transform(regexp_extract_all(reverse({_DIGITS_SQL}), '.', 0), (digit, at) -> int(digit) * (1 + at % 2)),
    0L, (total, term) -> total + term DIV 10 + term % 10) % 10 = 0"""
_MOD_97_CHECK_SQL = """aggregate(
    transform(regexp_extract_all(substr(value, 5) || left(value, 4), '[^ ]', 0), symbol -> int(conv(symbol, 36, 10))),
    0, (rest, number) -> (rest * if(number > 9, 100, 10) + number) % 97) = 1"""
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api_key|apikey"
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora|Dear|Contact"
# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Catherine|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|"
    "Francisco|Hans|Isabel|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Klaus|Laura|Linda|Louis|Luis|Manuel|"
    "Maria|María|Marie|Mary|Michael|Michel|Monika|Nathalie|Patricia|Paul|Peter|Pierre|Richard|Robert|Sabine|Sarah|"
    "Sophie|Stefan|Susan|Thomas|Ursula|William"
)


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of personal data.

    ``pattern`` extracts candidate spans from texts that pass ``precheck``. The other conditions are
    SQL expressions on the span's ``value``.
    """

    pattern: str
    precheck: str
    # ``plausible`` filters candidates before voting; ``certain`` marks them as personal data regardless of votes.
    plausible: str = "true"
    certain: str = "false"
    # Regex labelers: a validity check that votes for or against a span (null abstains), and its typical format.
    valid: str = "NULL"
    layout: str | None = None
    # Gazetteer labeler: patterns for known personal and known non-personal values.
    listed: str | None = None
    impersonal: str | None = None
    # Context labeler: cue words that typically precede this kind of span.
    cues: str | None = None


_IP_CHECK_SQL = "forall(split(value, '[.]'), part -> double(part) <= 255)"
KINDS = {
    "email": PersonalDataKind(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        precheck="contains(text, '@')",
        certain="true",
        valid="value RLIKE '[.][A-Za-z]{2,}$'",
        layout=r"^[A-Za-z]+[._][A-Za-z0-9]+@",
        listed=r"(?i)@(gmail|gmx|hotmail|icloud|mail|orange|outlook|proton|web|yahoo)",
        impersonal=r"(?i)^(admin|info|no-?reply|sales|support)@",
        cues="e-?mail|mail|contact|write|courriel|correo",
    ),
    "ip": PersonalDataKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        precheck="has_digit",
        plausible=_IP_CHECK_SQL,
        certain="true",
        layout=r"^[1-9][0-9]{1,2}\.",
        impersonal=r"^(0|10|127|192\.168|255)\.",
        cues="ip|address|host|client|adresse",
    ),
    "card": PersonalDataKind(
        r"[0-9](?:[ -]?[0-9])++",
        precheck="has_digit",
        plausible=f"length({_DIGITS_SQL}) BETWEEN 13 AND 19",
        certain=_LUHN_CHECK_SQL,
        valid=_LUHN_CHECK_SQL,
        layout=r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=r"^(4|5[1-5]|3[47]|6011|65)",
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    "phone": PersonalDataKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        precheck="contains(text, '+')",
        plausible=f"length({_DIGITS_SQL}) BETWEEN 7 AND 15",
        certain=f"length({_DIGITS_SQL}) >= 9",
        valid=f"length({_DIGITS_SQL}) >= 9",
        layout=r"^\+[0-9]{1,3}[ .-]",
        listed=r"^\+(1|33|34|39|41|43|44|49|52|61|81|86|91)",
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    "local_phone": PersonalDataKind(
        r"[(0-9](?<![0-9].)(?:(?<=\()[0-9]{3}\) ?|(?<=[0-9])[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        precheck="has_digit",
        valid="value RLIKE '^[(]?[2-9]'",
        layout=r"^(\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-",
        impersonal=r"^\(?8(00|33|44|55|66|77|88)",
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    "ssn": PersonalDataKind(
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])",
        precheck="has_digit",
        valid="NOT value RLIKE '^(000|666|9)|-00-|0000$'",
        cues="ssn|social security",
    ),
    "iban": PersonalDataKind(
        r"[A-Z](?<![A-Z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3}+)?",
        precheck="has_digit",
        valid=_MOD_97_CHECK_SQL,
        listed=r"^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="iban|account|konto|compte|cuenta",
    ),
    "credential": PersonalDataKind(
        r"[A-Za-z0-9_](?<![A-Za-z0-9_].)(?=[A-Za-z0-9_]{15})[A-Za-z_]*+[0-9][A-Za-z0-9_]*+",
        precheck="has_digit",
        plausible="value RLIKE '[A-Za-z]'",
        layout=r"^(AKIA[A-Z0-9]{16}|gh[pos]_[A-Za-z0-9]{36})$",
        listed=r"^(AKIA|ASIA|gh[pos]_|sk_live_)",
        cues=_SECRET_NAMES,
    ),
    "name": PersonalDataKind(
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_TITLES})(?: \p{{Lu}}\p{{Ll}}++)++",
        precheck="true",
        listed=rf"(^| )({_GIVEN_NAMES}) (?!\2)",
        cues=f"{_TITLES}|name is|signed",
    ),
}
# Cue words that typically precede a non-personal identifier.
IMPERSONAL_CUES = "version|build|commit|checksum|order|invoice|isbn|serial|tracking|sku"
