"""DataFrame operators: extraction, diff, business rules, report, mailbox, quality."""
