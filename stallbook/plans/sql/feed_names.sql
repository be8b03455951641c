SELECT unnest(['customers', 'geolocation', 'order_items', 'payments', 'reviews', 'orders',
               'products', 'sellers', 'translation']) AS feed
