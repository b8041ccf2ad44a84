from conftest_llm import docs, nothing, texts

__all__ = ["docs", "nothing", "texts"]
