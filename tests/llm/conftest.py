import pytest

from tests.llm.support import AT_SCALE_CONF
from tests.support import settings
from tickwarden.llm.queries import resolve_tokenizer_path


@pytest.fixture(params=[{}, AT_SCALE_CONF], ids=["small", "at scale"])
def any_scale(spark, request):
    with settings(spark, request.param):
        yield spark


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path()
