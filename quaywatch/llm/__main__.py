from quaywatch.catalog import all_jobs
from quaywatch.cli import main
from quaywatch.llm import jobs

main(jobs=all_jobs([jobs]))
