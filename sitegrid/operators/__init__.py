"""DataFrame operators: HTML elements to rows, capture selection and checks."""
