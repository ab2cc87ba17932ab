"""Billing jobs and reports covering customer charges and payments."""
