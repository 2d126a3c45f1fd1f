import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

# Disable timing checks: Spark may be using every core, which makes example timings unreliable.
settings.register_profile(
    "shared", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("shared")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
