"""Writers: message topics or folders, versioned snapshot tables, relational archives."""
