"""Run with `python -m catchwork`, or pass this file to spark-submit."""

from catchwork.cli import main

if __name__ == "__main__":
    main()
