"""Substitute `${VARIABLE}` placeholders in settings and detect unresolved ones."""

import re

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


class MissingSettingError(ValueError):
    """A required setting is empty or contains an unresolved placeholder."""


def substitute_variables(text: str, variables) -> str:
    """Replace each `${NAME}` in `text` from `variables`, leaving unknown names unchanged."""
    return _PLACEHOLDER.sub(lambda match: variables.get(match[1], match[0]), text)


def is_set(value: str | None) -> bool:
    """Return whether a setting is non-empty and has no unresolved placeholders."""
    return bool(value) and not _PLACEHOLDER.search(value)


def require_settings(settings: dict[str, str | None]) -> None:
    """Raise an error naming any unset settings. Values are omitted because they may be secrets."""
    missing = [name for name, value in settings.items() if not is_set(value)]
    if missing:
        raise MissingSettingError(f"not set: {', '.join(missing)}")
