from lendmart.cli import main
from lendmart.llm.jobs import JOBS

if __name__ == "__main__":
    main(commands=JOBS)
