"""Reference SQL kept beside the library code."""

from pathlib import Path

import fareline

ROOT = Path(fareline.__file__).parent


def reference_sql(package: str, name: str) -> str:
    return (ROOT / package / f"{name}.sql").read_text()
