"""Jobs that process online application form data: free-text numbers, arrays and arrays of structs."""
