"""End-to-end jobs: batch runs, samples, serving, and jobs over a table folder."""
