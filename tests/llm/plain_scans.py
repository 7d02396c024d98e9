"""Reference regex scanner for the fixed PII and secret patterns."""

import re


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def scan(text: str | None, patterns: dict) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[0])
