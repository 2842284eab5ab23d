from cowatch.cli import build_parser, main
from cowatch.llm import queries

if __name__ == "__main__":
    main(
        parser=build_parser(
            "cowatch.llm", "Prepare a text corpus for training.", [queries]
        )
    )
