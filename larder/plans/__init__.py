"""The jobs: each module holds pure DataFrame-to-DataFrame plans and the jobs that run them."""
