"""Data quality checks and audits that find input issues and measure their impact on downstream tables and reports."""
