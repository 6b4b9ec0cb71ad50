"""Security analytics over the audit logs: logins, grants, findings and tool calls."""
