"""Platform inventory reports: scheduled jobs, job runs, cloud resources and stored files."""
